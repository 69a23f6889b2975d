"""Money over time: what payments covered, how the loan book moved, and how the report was revised.

Each job gathers the rows of one loan in one place once, works out what changes
there, and only shuffles those changes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duelens.functions.columns import amount_bucket, days_between, due_date, flag_overdue, idiv, period_of, share_pct
from duelens.plans.credit import payment_schedule

LOAN = ["client_id", "loan_name"]
REPORT_CELL = ["period", "loan_amount_bucket"]


def payment_allocation(payments: DataFrame) -> DataFrame:
    """Which instalments the money of each payment covered, oldest instalment first.

    `payments` carry their loan's `paid_amount`, `payment_numbers` and start.
    The money of a loan is one running sum and its instalments, all of one
    amount, another; a payment covers the instalments whose stretch of the
    second sum its own stretch of the first overlaps.  As instalments are
    equal, their numbers follow from the sum alone and nothing is joined.
    """
    earlier = Window.partitionBy(*LOAN).orderBy("payment_fact_date", "payment_number").rowsBetween(Window.unboundedPreceding, -1)
    due = F.col("paid_amount").cast("long")
    scheduled = due * F.col("payment_numbers")
    paid = (
        payments.filter((F.col("paid_fact_amount") > 0) & (due > 0) & (F.col("payment_numbers") > 0))
        .withColumn("_from", F.coalesce(F.sum(F.col("paid_fact_amount").cast("long")).over(earlier), F.lit(0)))
        .withColumn("_to", F.least(F.col("_from") + F.col("paid_fact_amount"), scheduled))
        .filter(F.col("_from") < F.col("_to"))
    )
    first, last = (idiv("_from", due) + 1).cast("int"), idiv(F.col("_to") + due - 1, due).cast("int")
    covered = paid.withColumn("instalment_number", F.explode(F.sequence(first, last)))
    end = F.col("instalment_number") * due
    return covered.withColumn("due_date", due_date("loan_start_date", "instalment_number")).select(
        *LOAN,
        F.col("payment_number").cast("int").alias("payment_number"),
        "instalment_number",
        "due_date",
        (F.least("_to", end) - F.greatest("_from", end - due)).alias("amount"),
        days_between("payment_fact_date", "due_date").cast("int").alias("days_late"),
        (F.col("_to") >= end).alias("completes"),
    )


def portfolio_rollforward(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Opening balance, money lent and repaid, closing balance and arrears of every month.

    Loans, instalments and payments become dated entries of one ledger.  A
    loan's entries meet in one place, where its arrears are followed; it hands
    on only months in which something of it changes.  The calendar, without
    gaps, then sums up the changes of all loans.
    """
    none = F.lit(0).cast("long")

    def entries(rows: DataFrame, day, issued=none, repaid=none, due=none, moved=True) -> DataFrame:
        return rows.select(
            *LOAN, period_of(day).alias("month"), issued.cast("long").alias("issued"), repaid.cast("long").alias("repaid"),
            due.cast("long").alias("due"), F.lit(moved).alias("moved"),
        )

    ledger = (
        entries(loans, "loan_start_date", issued=F.col("loan_amount"))
        .unionByName(entries(payment_schedule(loans), "due_date", due=F.col("amount_due"), moved=False))
        .unionByName(entries(payments, "payment_fact_date", repaid=F.col("paid_fact_amount")))
    )
    # a loan's months share a partition, so neither the sums nor the running balance shuffle again
    months = ledger.repartition(*LOAN).groupBy(*LOAN, "month").agg(
        *(F.sum(c).alias(c) for c in ("issued", "repaid", "due")), F.max("moved").alias("moved")
    )
    so_far = Window.partitionBy(*LOAN).orderBy("month")
    owed = months.withColumn("arrears", F.greatest(F.sum(F.col("due") - F.col("repaid")).over(so_far), none))
    before = F.lag("arrears", 1, 0).over(so_far)
    changes = owed.select(
        "month", "issued", "repaid", "moved",
        (F.col("arrears") - before).alias("arrears"),
        ((F.col("arrears") > 0).cast("long") - (before > 0).cast("long")).alias("loans_in_arrears"),
    ).filter(F.col("moved") | (F.col("arrears") != 0))
    sums = ("issued", "repaid", "arrears", "loans_in_arrears")
    by_month = changes.groupBy("month").agg(*(F.sum(c).alias(c) for c in sums), F.max("moved").alias("moved")).checkpoint()

    ends = by_month.filter("moved").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = ends.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = calendar.join(by_month, "month", "left").fillna(0, list(sums))
    until = Window.orderBy("month")  # one row a month
    closing = F.sum(F.col("issued") - F.col("repaid")).over(until)
    return filled.select(
        "month",
        (closing - F.col("issued") + F.col("repaid")).alias("opening_balance"),
        "issued",
        "repaid",
        closing.alias("closing_balance"),
        F.sum("arrears").over(until).alias("arrears"),
        F.sum("loans_in_arrears").over(until).alias("loans_in_arrears"),
    )


def report_revisions(facts: DataFrame) -> DataFrame:
    """What each batch changed in the monthly overdue report, and from what to what.

    The mart is read once.  A loan-month counts from the first batch that
    brings a payment of it, and counts as overdue from the first that brings a
    flagged one; so a batch touches only the loan-months it has payments of,
    and the report after it is the running sum of what the batches added.
    """
    loan_month = Window.partitionBy(*LOAN, "period")
    status = F.col("status").cast("int")
    added = (
        facts.withColumn("period", period_of("payment_date"))
        .withColumn("loan_amount_bucket", amount_bucket())
        .repartition(*LOAN, "period")
        .groupBy(*LOAN, *REPORT_CELL, "batch")
        .agg(
            F.max(status).alias("flagged"),
            F.sum(F.col("loan_amount").cast("long")).alias("issued"),
            F.sum(F.when(F.col("status"), F.col("paid_fact_amount").cast("long")).otherwise(0)).alias("paid"),
        )
        .withColumn("loans", (F.col("batch") == F.min("batch").over(loan_month)).cast("int"))
        .withColumn("overdue", F.coalesce(F.col("batch") == F.min(F.when(F.col("flagged") == 1, F.col("batch"))).over(loan_month), F.lit(False)).cast("int"))
        .groupBy("batch", *REPORT_CELL)
        .agg(*(F.sum(c).alias(c) for c in ("loans", "overdue", "issued", "paid")))
    )
    cell = Window.partitionBy(*REPORT_CELL).orderBy("batch")
    after = added.select(
        "batch", *REPORT_CELL,
        F.sum("loans").over(cell).alias("total_loans_after"),
        F.sum("overdue").over(cell).alias("total_overdue_loans_after"),
        (F.row_number().over(cell) == 1).alias("new"),
        ((F.col("loans") != 0) | (F.col("overdue") != 0) | (F.col("issued") != 0) | (F.col("paid") != 0)).alias("changed"),
    ).withColumn("pct_overdue_loans_after", share_pct("total_overdue_loans_after", "total_loans_after"))
    figures = ("total_loans", "total_overdue_loans", "pct_overdue_loans")
    with_before = after.withColumns({f"{c}_before": F.lag(f"{c}_after").over(cell) for c in figures})
    return with_before.filter(F.col("new") | F.col("changed")).select(
        F.col("batch").cast("int").alias("batch"), *REPORT_CELL, *(f"{c}_{when}" for c in figures for when in ("before", "after"))
    )


def latest_facts(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Report facts in which the last valid record of each loan and payment counts, not the first.

    `loans` and `payments` are all delivered records with their `batch` and the
    `reason` for which a record is refused; each payment is judged anew.
    """

    def last(rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
        newest = F.max(F.struct("batch", *values)).alias("_last")
        return rows.filter(F.col("reason").isNull()).groupBy(*key).agg(newest).select(*key, *(f"_last.{c}" for c in values))

    terms = last(loans, LOAN, ["loan_amount", "paid_amount"])
    paid = last(payments, [*LOAN, "payment_number"], ["payment_date", "payment_fact_date", "paid_fact_amount"])
    return paid.join(terms, LOAN).withColumn("status", flag_overdue())


def restated_report(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Two monthly reports side by side: the published figures and, ending in `_restated`, the corrected ones."""
    figures = [c for c in published.columns if c not in (*REPORT_CELL, "year", "month")]
    other = corrected.select(*REPORT_CELL, *(F.col(c).alias(f"{c}_restated") for c in figures))
    return published.select(*REPORT_CELL, *figures).join(other, REPORT_CELL, "full")
