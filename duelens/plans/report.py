"""The monthly overdue report and its building blocks.

The report counts, per due month and loan-size bucket, the loans with a
payment due, how many of them had a flagged (late or short) payment that
month, their share, the principal summed over payment rows and the money
paid on flagged payments.

Plan: one scan of the mart, one aggregation to loan-month grain (any flag,
row count, sums), then a small aggregation to month x bucket.  A loan has
one amount and so one bucket, and every overdue loan-month is also an active
one, so no self-join and no distinct aggregation (with its row-multiplying
Expand) is needed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duelens.functions.columns import amount_bucket, period_of, share_pct
from duelens.schemas import REPORT_COLUMNS

LOAN = ["client_id", "loan_name"]


def with_period_and_bucket(mart: DataFrame) -> DataFrame:
    return mart.withColumn("period", period_of("payment_date")).withColumn(
        "loan_amount_bucket", amount_bucket("loan_amount")
    )


def loan_months(mart: DataFrame) -> DataFrame:
    """One row per loan and due month: flagged or not, payment rows, principal
    over those rows and money paid on flagged ones."""
    return (
        with_period_and_bucket(mart)
        .groupBy(*LOAN, "period", "loan_amount_bucket")
        .agg(
            F.max(F.col("status").cast("int")).alias("overdue"),
            F.count(F.lit(1)).alias("payments"),
            F.sum("loan_amount").alias("issued"),
            F.sum(F.when(F.col("status"), F.col("paid_fact_amount"))).alias("paid_on_overdue"),
        )
    )


def overdue_by_month_and_amount(mart: DataFrame) -> DataFrame:
    """The flagship report, ordered by month and then bucket label as binary text."""
    monthly = (
        loan_months(mart)
        .groupBy("period", "loan_amount_bucket")
        .agg(
            F.count(F.lit(1)).alias("total_loans"),
            F.sum("overdue").cast("long").alias("total_overdue_loans"),
            F.sum("issued").cast("long").alias("sum_issued_loans"),
            F.coalesce(F.sum("paid_on_overdue"), F.lit(0)).cast("long").alias("sum_overdue_payments"),
        )
    )
    return (
        monthly.select(
            "period",
            F.year("period").alias("year"),
            F.month("period").alias("month"),
            "loan_amount_bucket",
            "total_loans",
            "total_overdue_loans",
            share_pct("total_overdue_loans", "total_loans").alias("pct_overdue_loans"),
            "sum_issued_loans",
            "sum_overdue_payments",
        )
        .select(*REPORT_COLUMNS)
        .orderBy("period", "loan_amount_bucket")
    )


def overdue_loan_months(mart: DataFrame) -> DataFrame:
    """Loan-months with at least one flagged payment."""
    return (
        with_period_and_bucket(mart.filter("status"))
        .select(*LOAN, "period", "loan_amount", "loan_amount_bucket")
        .distinct()
    )


def monthly_active(mart: DataFrame) -> DataFrame:
    """Per month and bucket: distinct loans, distinct borrowers, principal over rows.

    Distinct counts go through two pre-aggregations (loan, then borrower),
    whose map-side combine also absorbs a borrower with very many rows.
    """
    per_loan = loan_months(mart)
    per_client = per_loan.groupBy("period", "loan_amount_bucket", "client_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("issued").alias("issued")
    )
    return per_client.groupBy("period", "loan_amount_bucket").agg(
        F.sum("loans").cast("long").alias("total_loans"),
        F.count(F.lit(1)).alias("total_clients"),
        F.sum("issued").cast("long").alias("sum_issued_loans"),
    )


def monthly_overdue(mart: DataFrame) -> DataFrame:
    """Per month and bucket: distinct loans with a flagged payment, money paid on them."""
    per_loan = (
        with_period_and_bucket(mart.filter("status"))
        .groupBy(*LOAN, "period", "loan_amount_bucket")
        .agg(F.sum("paid_fact_amount").alias("paid"))
    )
    return per_loan.groupBy("period", "loan_amount_bucket").agg(
        F.count(F.lit(1)).alias("total_overdue_loans"),
        F.sum("paid").cast("long").alias("sum_overdue_payments"),
    )


def rows_in_overdue_months(mart: DataFrame) -> DataFrame:
    """Payment rows of loans that have a flagged payment in the same due month."""
    loan_month = Window.partitionBy(*LOAN, "period")
    return (
        mart.withColumn("period", period_of("payment_date"))
        .withColumn("_any", F.max(F.col("status").cast("int")).over(loan_month))
        .filter("_any = 1")
        .select(*LOAN, "payment_number", "period", "loan_amount", "paid_fact_amount", "status")
    )


def combine_monthly(active: DataFrame, overdue: DataFrame) -> DataFrame:
    """The report assembled from its two halves by a full outer join on month
    and bucket, gaps filled with 0 (the join form of the flagship report)."""
    joined = active.join(overdue, ["period", "loan_amount_bucket"], "full")
    total = F.coalesce(F.col("total_loans"), F.lit(0))
    over = F.coalesce(F.col("total_overdue_loans"), F.lit(0))
    return (
        joined.select(
            "period",
            F.year("period").alias("year"),
            F.month("period").alias("month"),
            "loan_amount_bucket",
            total.cast("long").alias("total_loans"),
            over.cast("long").alias("total_overdue_loans"),
            share_pct(over, total).alias("pct_overdue_loans"),
            F.coalesce(F.col("sum_issued_loans"), F.lit(0)).cast("long").alias("sum_issued_loans"),
            F.coalesce(F.col("sum_overdue_payments"), F.lit(0)).cast("long").alias("sum_overdue_payments"),
        )
        .orderBy("period", "loan_amount_bucket")
    )


def report_for_buckets(
    report: DataFrame,
    buckets: Iterable[str],
    from_month=None,
    to_month=None,
) -> DataFrame:
    """Report rows of the chosen size buckets and month range, same order."""
    labels = list(buckets)
    if not labels:
        raise ValueError("choose at least one bucket")
    out = report.filter(F.col("loan_amount_bucket").isin(*labels))
    if from_month is not None:
        out = out.filter(F.col("period") >= F.lit(from_month).cast("date"))
    if to_month is not None:
        out = out.filter(F.col("period") <= F.lit(to_month).cast("date"))
    return out.orderBy("period", "loan_amount_bucket")


def overdue_trend(report: DataFrame, from_month=None, to_month=None, buckets: Iterable[str] | None = None) -> DataFrame:
    """Monthly overdue share over the chosen buckets: counts summed first,
    then one percentage (never an average of percentages)."""
    rows = report
    if buckets is not None:
        rows = rows.filter(F.col("loan_amount_bucket").isin(*list(buckets)))
    if from_month is not None:
        rows = rows.filter(F.col("period") >= F.lit(from_month).cast("date"))
    if to_month is not None:
        rows = rows.filter(F.col("period") <= F.lit(to_month).cast("date"))
    summed = rows.groupBy("period").agg(
        F.sum("total_loans").cast("long").alias("total_loans"),
        F.sum("total_overdue_loans").cast("long").alias("total_overdue_loans"),
    )
    return summed.select(
        "period",
        "total_loans",
        "total_overdue_loans",
        share_pct("total_overdue_loans", "total_loans").alias("pct_overdue_loans"),
    ).orderBy("period")


def vintage_overdue_curve(facts: DataFrame) -> DataFrame:
    """Loan vintages: for loans started in the same quarter, the share that
    has had a flagged payment by each month on book.

    A loan is observed at month m (1 = its first instalment) while it has a
    payment numbered m or later; it counts as flagged at m once a payment
    numbered m or lower was flagged.  One aggregation to loan grain, an
    expansion bounded by each loan's own payment count, and a grouping by
    cohort and month."""
    per_loan = facts.groupBy(*LOAN).agg(
        F.min(F.trunc(F.to_date("loan_start_date"), "quarter")).alias("cohort"),
        F.max(F.col("payment_number").cast("int")).alias("last_seen"),
        F.min(F.when(F.col("status"), F.col("payment_number").cast("int"))).alias("first_flag"),
    )
    months = per_loan.filter(F.col("last_seen") >= 1).select(
        "cohort", "first_flag", F.explode(F.sequence(F.lit(1), F.col("last_seen"))).alias("month_on_book")
    )
    curve = months.groupBy("cohort", "month_on_book").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(F.col("first_flag") <= F.col("month_on_book"), F.lit(1))).alias("flagged_loans"),
    )
    return curve.select(
        "cohort",
        F.col("month_on_book").cast("int").alias("month_on_book"),
        "loans",
        "flagged_loans",
        (F.col("flagged_loans") / F.col("loans")).cast("double").alias("share"),
    ).orderBy("cohort", "month_on_book")
