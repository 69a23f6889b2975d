"""Scorecard risk, loan terms, repayment schedules and overdue state on a date.

The scorecard is configuration turned into Column expressions (map lookups
and null penalties), so scoring stays a projection with no shuffle.  Points
are exact integers (hundredths), so 0.30 is never above 0.30.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duelens.functions.columns import due_date, share_pct
from duelens.plans.dashboard import age_band_label
from duelens.schemas import BORROWER_COLUMNS

DEFAULT_AS_OF = dt.date(2025, 12, 31)
LOAN = ["client_id", "loan_name"]
PAYMENT = ["client_id", "loan_name", "payment_number"]

# Default scorecard in hundredths: base points, points per category value,
# points per age band, and the penalty for each unknown (null) attribute.
SCORECARD = {
    "base": 10,
    "null_penalty": 5,
    "gender": {"Мужчина": 2, "Женщина": 1},
    "age": {"18-25": 5, "26-35": 3, "36-45": 2, "46-60": 4, "61-75": 6},
    "education": {"Начальное": 6, "Среднее": 4, "Высшее": 2, "Два высших": 1},
    "count_of_children": {0: 1, 1: 2, 2: 3, 3: 4, 4: 5},
    "job_type": {"Работает по найму": 2, "ИП": 4, "Самозанятый": 5, "Безработный": 10},
    "family_status": {"В браке": 2, "Не в браке": 3},
}
HIGH_RISK_POINTS = 30
# Last day past due of each collections bucket; later ones are "90+".
DAYS_PAST_DUE_BUCKETS = [(30, "1-30"), (60, "31-60"), (90, "61-90")]


def _date(v) -> Column:
    return F.lit(v).cast("date")


def scorecard_age(birth_date: str | Column, as_of) -> Column:
    """Whole days from birth to `as_of` divided by 365, rounded down."""
    b = F.col(birth_date) if isinstance(birth_date, str) else birth_date
    return F.floor(F.datediff(_date(as_of), b) / F.lit(365)).cast("int")


def calendar_age(birth_date: str | Column, as_of) -> Column:
    """Completed years by the calendar."""
    b = F.col(birth_date) if isinstance(birth_date, str) else birth_date
    a = _date(as_of)
    before = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (F.year(a) - F.year(b) - F.when(before, 1).otherwise(0)).cast("int")


def client_age(borrowers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return borrowers.select(
        "client_id",
        "birth_date",
        scorecard_age("birth_date", as_of).alias("age"),
        calendar_age("birth_date", as_of).alias("calendar_age"),
    )


def age_band(borrowers: DataFrame, as_of=DEFAULT_AS_OF, bands=SCORECARD["age"]) -> DataFrame:
    """First inclusive band holding the age, with its points; null outside all bands."""
    age = scorecard_age("birth_date", as_of)
    label = age_band_label(age)
    points = F.element_at(F.create_map(*[x for k, v in bands.items() for x in (F.lit(k), F.lit(v))]), label)
    return borrowers.select("client_id", age.alias("age"), label.alias("band"), points.cast("int").alias("points"))


def _lookup(value: Column, table: dict) -> Column:
    m = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, value)


def risk_points(as_of=DEFAULT_AS_OF, card: dict = SCORECARD) -> Column:
    """Scorecard points of a borrower row; null when a present value has no entry."""
    penalty = F.lit(card["null_penalty"])
    age = scorecard_age("birth_date", as_of)
    factors = {
        "gender": _lookup(F.col("gender"), card["gender"]),
        "birth_date": _lookup(age_band_label(age), card["age"]),
        "education": _lookup(F.col("education"), card["education"]),
        "count_of_children": _lookup(F.col("count_of_children").cast("int"), card["count_of_children"]),
        "job_type": _lookup(F.col("job_type"), card["job_type"]),
        "family_status": _lookup(F.col("family_status"), card["family_status"]),
    }
    total = F.lit(card["base"])
    for c in BORROWER_COLUMNS:
        part = factors.get(c, F.lit(0))
        total = total + F.when(F.col(c).isNull(), penalty).otherwise(part)
    return total.cast("int")


def risk_of(points: Column) -> Column:
    """points / 100 clamped to [0, 1] as decimal(3,2); null stays null."""
    clamped = F.when(points.isNotNull(), F.least(F.greatest(points, F.lit(0)), F.lit(100)))
    return (clamped.cast("decimal(5,0)") / F.lit(100)).cast("decimal(3,2)")


def risk_score(borrowers: DataFrame, as_of=DEFAULT_AS_OF, card: dict = SCORECARD) -> DataFrame:
    pts = risk_points(as_of, card)
    return borrowers.select("client_id", pts.alias("points"), risk_of(pts).alias("risk"))


def high_risk_clients(borrowers: DataFrame, as_of=DEFAULT_AS_OF, card: dict = SCORECARD) -> DataFrame:
    """Borrowers whose risk is strictly above 0.30 (compared in whole hundredths)."""
    pts = risk_points(as_of, card)
    scored = borrowers.select("client_id", "fio", "region", "job_type", risk_of(pts).alias("risk"))
    return scored.filter(F.col("risk") > F.lit(HIGH_RISK_POINTS).cast("decimal(5,0)") / F.lit(100))


def loan_terms(loans: DataFrame) -> DataFrame:
    """Term in months from start to end (ignoring days) and the instalment
    principal / term rounded half to even; loans with no positive term drop."""
    term = (
        (F.year("loan_end_date") - F.year("loan_start_date")) * 12
        + (F.month("loan_end_date") - F.month("loan_start_date"))
        + 1
    ).cast("int")
    out = loans.withColumn("term", term).filter("term > 0")
    instalment = F.bround(F.col("loan_amount").cast("decimal(20,0)") / F.col("term"), 0).cast("int")
    out = out.withColumn("instalment", instalment)
    matches = (F.col("payment_numbers") == F.col("term")) & (F.col("paid_amount") == F.col("instalment"))
    return out.select(*LOAN, "term", "instalment", F.coalesce(matches, F.lit(False)).alias("matches"))


def payment_schedule(loans: DataFrame) -> DataFrame:
    """One row per loan and instalment 1..payment_numbers with its due date."""
    return (
        loans.filter(F.col("payment_numbers") > 0)
        .select(
            *LOAN,
            "loan_start_date",
            "paid_amount",
            F.explode(F.sequence(F.lit(1), F.col("payment_numbers").cast("int"))).alias("payment_number"),
        )
        .select(
            *LOAN,
            "payment_number",
            due_date("loan_start_date", "payment_number").alias("due_date"),
            F.col("paid_amount").alias("amount_due"),
        )
    )


def missing_instalments(loans: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Instalments due on or before `as_of` with no recorded payment."""
    due = payment_schedule(loans).filter(F.col("due_date") <= _date(as_of))
    paid = payments.select(*LOAN, F.col("payment_number").cast("int").alias("payment_number"))
    return due.join(paid, PAYMENT, "left_anti").select(
        *LOAN,
        "payment_number",
        "due_date",
        F.col("amount_due").alias("paid_amount"),
        F.datediff(_date(as_of), F.col("due_date")).alias("days_overdue"),
    )


def overdue_as_of(loans: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per loan with an instalment due by `as_of`: how many are due, how many
    still unpaid that day (a short payment counts as paid), the oldest unpaid
    due date and days past it."""
    due = payment_schedule(loans).filter(F.col("due_date") <= _date(as_of))
    paid = payments.filter(F.to_date("payment_fact_date") <= _date(as_of)).select(
        *LOAN, F.col("payment_number").cast("int").alias("payment_number"), F.lit(True).alias("paid")
    )
    marked = due.join(paid, PAYMENT, "left")
    unpaid = F.col("paid").isNull()
    per_loan = marked.groupBy(*LOAN).agg(
        F.count(F.lit(1)).cast("int").alias("due_count"),
        F.count(F.when(unpaid, F.lit(1))).cast("int").alias("unpaid_count"),
        F.max("amount_due").alias("amount_due"),
        F.min(F.when(unpaid, F.col("due_date"))).alias("oldest_unpaid_due"),
    )
    return per_loan.select(
        *LOAN,
        "due_count",
        "unpaid_count",
        (F.col("unpaid_count").cast("long") * F.col("amount_due")).cast("long").alias("unpaid_amount"),
        "oldest_unpaid_due",
        F.coalesce(F.datediff(_date(as_of), F.col("oldest_unpaid_due")), F.lit(0)).alias("days_past_due"),
        (F.col("unpaid_count") > 0).alias("overdue"),
    )


def days_past_due_bucket(days: Column) -> Column:
    """Collections bucket of a loan that is `days` past its oldest unpaid due date."""
    label = F.when(days <= 0, F.lit("current"))
    for last, name in DAYS_PAST_DUE_BUCKETS:
        label = label.when(days <= last, F.lit(name))
    return label.otherwise(F.lit("90+"))


def delinquency_roll_rates(loans: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How loans move between days-past-due buckets from one month's end to the next.

    Each loan's instalments are gathered once, as (due, paid) dates, and its
    state at every month end is worked out from them in place; only the counts
    of moves are shuffled after that.  A loan takes part from the first month
    end with something due, and stays in after its last instalment.
    """
    paid = payments.select(
        *LOAN, F.col("payment_number").cast("int").alias("payment_number"), F.to_date("payment_fact_date").alias("paid")
    )
    # the last month end that isn't after `as_of`
    last_end = F.date_sub(F.trunc(F.date_add(_date(as_of), 1), "month"), 1)
    per_loan = (
        payment_schedule(loans)
        .filter(F.col("due_date") <= last_end)
        .join(paid, PAYMENT, "left")
        .groupBy(*LOAN)
        .agg(F.min("due_date").alias("first_due"), F.collect_list(F.struct("due_date", "paid")).alias("instalments"))
        .filter(F.last_day("first_due") < last_end)
    )

    def bucket_on(day: Column) -> Column:
        open_ = F.filter("instalments", lambda i: (i["due_date"] <= day) & (i["paid"].isNull() | (i["paid"] > day)))
        oldest = F.array_min(F.transform(open_, lambda i: i["due_date"]))
        return days_past_due_bucket(F.coalesce(F.datediff(day, oldest), F.lit(0)))

    months = F.sequence(F.trunc("first_due", "month"), F.trunc(last_end, "month"), F.expr("INTERVAL 1 MONTH"))
    states = per_loan.select(months.alias("months"), F.transform(months, lambda m: bucket_on(F.last_day(m))).alias("buckets"))
    moves = states.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size("months") - 1),
                lambda i: F.struct(
                    F.get("months", i).alias("month"),
                    F.get("buckets", i - 1).alias("from_bucket"),
                    F.get("buckets", i).alias("to_bucket"),
                ),
            )
        ).alias("move")
    ).select("move.*")
    counted = moves.groupBy("month", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))
    of_bucket = F.sum("loans").over(Window.partitionBy("month", "from_bucket"))
    return counted.withColumn("_all", of_bucket).select(
        "month", "from_bucket", "to_bucket", "loans", share_pct("loans", "_all").alias("pct_of_from")
    )


def loan_reconciliation(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Per loan: instalments received, outside the term and missing, and how
    the instalments add up against the principal."""
    in_term = F.col("payment_number").between(F.lit(1), F.col("term"))
    got = (
        payments.select(*LOAN, "payment_number", "paid_fact_amount")
        .join(loans.select(*LOAN, F.col("payment_numbers").cast("int").alias("term")), LOAN)
        .groupBy(*LOAN)
        .agg(
            F.count(F.when(in_term, F.lit(1))).alias("received"),
            F.count(F.when(~in_term, F.lit(1))).alias("out_of_range"),
            F.sum("paid_fact_amount").alias("paid_total"),
        )
    )
    term = F.col("payment_numbers").cast("int")
    last_due = due_date("loan_start_date", term)
    scheduled = F.col("paid_amount").cast("long") * term
    return loans.join(got, LOAN, "left").select(
        *LOAN,
        term.alias("term"),
        F.coalesce(F.col("received"), F.lit(0)).cast("long").alias("received"),
        F.coalesce(F.col("out_of_range"), F.lit(0)).cast("long").alias("out_of_range"),
        (term - F.coalesce(F.col("received"), F.lit(0))).cast("long").alias("missing"),
        scheduled.alias("scheduled_total"),
        (scheduled - F.col("loan_amount")).cast("long").alias("rounding_gap"),
        F.coalesce(F.col("paid_total"), F.lit(0)).cast("long").alias("paid_total"),
        last_due.alias("last_due"),
        (last_due > F.to_date("loan_end_date")).alias("after_end"),
    )


def overdue_by_risk_band(mart: DataFrame, borrowers: DataFrame, as_of=DEFAULT_AS_OF, card: dict = SCORECARD) -> DataFrame:
    """Overdue rates of high-, low- and un-scored borrowers: does the score
    rank borrowers by their later delinquency?"""
    risk = risk_of(risk_points(as_of, card))
    band = (
        F.when(risk.isNull(), F.lit("unscored"))
        .when(risk > F.lit(HIGH_RISK_POINTS).cast("decimal(5,0)") / F.lit(100), F.lit("high"))
        .otherwise(F.lit("low"))
    )
    bands = borrowers.select("client_id", band.alias("band"))
    per_loan = mart.groupBy(*LOAN).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(F.col("status"), F.lit(1))).alias("overdue_payments"),
    )
    per_client = per_loan.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(F.col("overdue_payments") > 0, F.lit(1))).alias("overdue_loans"),
        F.sum("payments").alias("payments"),
        F.sum("overdue_payments").alias("overdue_payments"),
    )
    per_band = per_client.join(bands, "client_id").groupBy("band").agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum("loans").cast("long").alias("loans"),
        F.sum("overdue_loans").cast("long").alias("overdue_loans"),
        F.sum("payments").cast("long").alias("payments"),
        F.sum("overdue_payments").cast("long").alias("overdue_payments"),
    )
    return per_band.select(
        "band", "clients", "loans", "overdue_loans", "payments", "overdue_payments",
        share_pct("overdue_payments", "payments").alias("pct_overdue_payments"),
    )


__all__ = [
    "age_band",
    "client_age",
    "delinquency_roll_rates",
    "high_risk_clients",
    "loan_reconciliation",
    "loan_terms",
    "missing_instalments",
    "overdue_as_of",
    "overdue_by_risk_band",
    "payment_schedule",
    "risk_score",
]
