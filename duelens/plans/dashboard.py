"""Dashboard cards, debtor tables and payment-delay distributions over the mart.

Every aggregation pre-aggregates on the finest key first (loan, or borrower
and loan) so that map-side combining absorbs a borrower holding a large
share of the rows, and current borrower attributes are joined only after
aggregation, one row per borrower.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duelens.functions.columns import amount_bucket, days_between, period_of

LOAN = ["client_id", "loan_name"]


def in_range(mart: DataFrame, from_date=None, to_date=None, buckets: Iterable[str] | None = None) -> DataFrame:
    """Mart rows whose due date (calendar day) lies in [from_date, to_date] and
    whose loan-size bucket is chosen; None means no bound / every bucket."""
    out = mart
    due = F.to_date("payment_date")
    if "due_year" in mart.columns:  # the written mart has a folder for each year
        if from_date is not None:
            out = out.filter(F.col("due_year") >= F.year(F.lit(from_date).cast("date")))
        if to_date is not None:
            out = out.filter(F.col("due_year") <= F.year(F.lit(to_date).cast("date")))
    if from_date is not None:
        out = out.filter(due >= F.lit(from_date).cast("date"))
    if to_date is not None:
        out = out.filter(due <= F.lit(to_date).cast("date"))
    if buckets is not None:
        out = out.filter(amount_bucket("loan_amount").isin(*list(buckets)))
    return out


def shortfall(paid_amount: str | Column = "paid_amount", paid: str | Column = "paid_fact_amount") -> Column:
    """What a payment fell short of its instalment, never negative."""
    due = F.col(paid_amount) if isinstance(paid_amount, str) else paid_amount
    got = F.col(paid) if isinstance(paid, str) else paid
    return F.greatest(due - got, F.lit(0))


def kpi_loan_amount(mart: DataFrame, from_date=None, to_date=None, buckets=None) -> DataFrame:
    """Total principal of loans with a payment due in range, each loan once."""
    loans = in_range(mart, from_date, to_date, buckets).groupBy(*LOAN).agg(F.max("loan_amount").alias("a"))
    return loans.agg(F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("total_principal"))


def kpi_loan_count(mart: DataFrame, from_date=None, to_date=None, buckets=None) -> DataFrame:
    """Loans with a payment due in range."""
    loans = in_range(mart, from_date, to_date, buckets).select(*LOAN).distinct()
    return loans.agg(F.count(F.lit(1)).alias("loan_count"))


def kpi_overdue_loan_count(mart: DataFrame, from_date=None, to_date=None, buckets=None) -> DataFrame:
    """Loans with at least one flagged payment due in range."""
    loans = in_range(mart, from_date, to_date, buckets).filter("status").select(*LOAN).distinct()
    return loans.agg(F.count(F.lit(1)).alias("overdue_loan_count"))


def kpi_overdue_amount(mart: DataFrame, from_date=None, to_date=None, buckets=None) -> DataFrame:
    """Money paid on flagged payments, shortfall over all payments, flagged count."""
    rows = in_range(mart, from_date, to_date, buckets)
    return rows.agg(
        F.coalesce(F.sum(F.when(F.col("status"), F.col("paid_fact_amount"))), F.lit(0)).cast("long").alias("paid_on_overdue"),
        F.coalesce(F.sum(shortfall()), F.lit(0)).cast("long").alias("shortfall"),
        F.count(F.when(F.col("status"), F.lit(1))).alias("overdue_payments"),
    )


def debtor_summary(mart: DataFrame, borrowers: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Per borrower with a flagged payment: overdue loans, flagged and late
    payments, money paid on them, shortfall and the longest delay."""
    flagged = in_range(mart, from_date, to_date).filter("status")
    late = days_between("payment_fact_date", "payment_date")
    per_loan = flagged.groupBy(*LOAN).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("payment_fact_date") > F.col("payment_date"), F.lit(1))).alias("late"),
        F.sum("paid_fact_amount").alias("paid"),
        F.sum(shortfall()).alias("short"),
        F.max(late).alias("max_late"),
    )
    per_client = per_loan.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("overdue_loans"),
        F.sum("n").cast("long").alias("overdue_payments"),
        F.sum("late").cast("long").alias("late_payments"),
        F.sum("paid").cast("long").alias("paid_on_overdue"),
        F.sum("short").cast("long").alias("shortfall"),
        F.greatest(F.max("max_late"), F.lit(0)).cast("int").alias("max_days_late"),
    )
    current = borrowers.select("client_id", "fio", "region", "job_type")
    return per_client.join(current, "client_id", "left").select(
        "client_id", "fio", "region", "job_type", "overdue_loans", "overdue_payments",
        "late_payments", "paid_on_overdue", "shortfall", "max_days_late",
    )


def top_debtors(mart: DataFrame, k: int = 100) -> DataFrame:
    """The k borrowers with the largest shortfall (ties: smaller client_id).
    The limit is the feature: a collection list of fixed length."""
    per_client = mart.groupBy("client_id").agg(
        F.sum(shortfall()).cast("long").alias("shortfall"),
        F.count(F.when(F.col("status"), F.lit(1))).alias("overdue_payments"),
    )
    top = per_client.filter("shortfall > 0").orderBy(F.col("shortfall").desc(), F.col("client_id")).limit(k)
    ranked = Window.orderBy(F.col("shortfall").desc(), F.col("client_id"))
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), "client_id", "shortfall", "overdue_payments")


def overdue_by_segment(mart: DataFrame, year: int = 2023) -> DataFrame:
    """Flagged payments of one due year by region, gender and job type (the
    mart's frozen values), each dimension dense-ranked by count."""
    flagged = mart.filter(F.col("status") & (F.year("payment_date") == F.lit(year)))
    dims = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in ("region", "gender", "job_type")]
    )
    per_client = (
        flagged.select("client_id", F.explode(dims).alias("d"))
        .select("client_id", "d.dimension", "d.value")
        .groupBy("dimension", "value", "client_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = per_client.groupBy("dimension", "value").agg(
        F.sum("n").cast("long").alias("flagged_payments"), F.count(F.lit(1)).alias("debtors")
    )
    rank = F.dense_rank().over(Window.partitionBy("dimension").orderBy(F.col("flagged_payments").desc()))
    return counts.select("dimension", "value", "flagged_payments", "debtors", rank.cast("int").alias("rank"))


def payment_delay_distribution(mart: DataFrame) -> DataFrame:
    """Per due month: payments made each number of days early (negative) or late."""
    return (
        mart.select(
            period_of("payment_date").alias("period"),
            days_between("payment_fact_date", "payment_date").alias("days_late"),
            (F.col("paid_fact_amount") < F.col("paid_amount")).alias("short"),
        )
        .groupBy("period", "days_late")
        .agg(F.count(F.lit(1)).alias("payments"), F.count(F.when(F.col("short"), F.lit(1))).alias("short_payments"))
    )


def approx_monthly_loan_count(mart: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct loans with a payment due per month from a mergeable HLL sketch
    (relative standard error about 1.04 / 2^(lg_k/2), under 1% at 14); the
    sketch counts small sets exactly.  `payments` is exact."""
    key = F.xxhash64("client_id", "loan_name")
    return (
        mart.select(period_of("payment_date").alias("period"), key.alias("k"))
        .groupBy("period")
        .agg(F.hll_sketch_agg("k", lg_k).alias("sketch"), F.count(F.lit(1)).alias("payments"))
        .select("period", F.hll_sketch_estimate("sketch").cast("long").alias("approx_loans"), "payments")
    )


def approx_delay_quantiles(mart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of days late per due month, each an
    actual value with rank error at most 1/accuracy."""
    late = days_between("payment_fact_date", "payment_date")
    q = F.percentile_approx(late, [0.5, 0.9, 0.99], accuracy)
    return (
        mart.groupBy(period_of("payment_date").alias("period"))
        .agg(q.alias("q"), F.count(F.lit(1)).alias("payments"))
        .select(
            "period",
            F.col("q")[0].cast("int").alias("p50_days_late"),
            F.col("q")[1].cast("int").alias("p90_days_late"),
            F.col("q")[2].cast("int").alias("p99_days_late"),
            "payments",
        )
    )


AGE_BANDS = (("18-25", 18, 25), ("26-35", 26, 35), ("36-45", 36, 45), ("46-60", 46, 60), ("61-75", 61, 75))


def age_band_label(age: Column, other: str | None = None) -> Column:
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other)) if other is not None else expr


def mart_traits() -> list[tuple[str, Column]]:
    """Name and value of each borrower and loan trait of a mart row, as they stood when it was loaded."""
    age = F.floor(F.datediff(F.to_date("payment_date"), F.col("birth_date")) / F.lit(365)).cast("int")
    return [
        ("gender", F.col("gender")),
        ("education", F.col("education")),
        ("job_type", F.col("job_type")),
        ("family_status", F.col("family_status")),
        ("region", F.col("region")),
        ("count_of_children", F.col("count_of_children").cast("string")),
        ("age_band", age_band_label(age, "other")),
        ("loan_amount_bucket", amount_bucket("loan_amount")),
    ]


def overdue_rate_by_trait(mart: DataFrame) -> DataFrame:
    """Share of flagged payments per value of each borrower trait (frozen
    mart values), null being its own value."""
    arr = F.array(*[F.struct(F.lit(n).alias("trait"), v.cast("string").alias("value")) for n, v in mart_traits()])
    counts = (
        mart.select(F.explode(arr).alias("t"), F.col("status"))
        .groupBy("t.trait", "t.value")
        .agg(F.count(F.lit(1)).alias("payments"), F.count(F.when(F.col("status"), F.lit(1))).alias("overdue_payments"))
    )
    return counts.select(
        "trait", "value", "payments", "overdue_payments",
        (F.col("overdue_payments") / F.col("payments")).cast("double").alias("share"),
    )
