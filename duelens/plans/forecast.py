"""Forecasts learned from payment history: which instalments will go overdue, and scorecard points.

All inputs of a forecast are bands or categories, so Spark reduces the history
to one count for each combination of them.  Their number is bounded by the
bands, not by the data; the logistic regression is fitted to these counts, and
the same history gives the same weights to the last digit.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duelens.plans.credit import payment_schedule, scorecard_age
from duelens.plans.dashboard import age_band_label

LOAN = ["client_id", "loan_name"]
PAYMENT = [*LOAN, "payment_number"]
HISTORY_FACTORS = ["unpaid_months", "flagged_share", "gender", "education", "job_type", "region"]
SCORE_FACTORS = ["gender", "age_band", "education", "count_of_children", "job_type", "family_status"]
UNKNOWN = ""  # stands for null among the categories
RIDGE = 2.0
POINTS_PER_UNIT = 100  # points for one unit of log odds

Weights = dict[str, dict[str, float]]


def fit_weights(history: DataFrame, factors: list[str]) -> tuple[float, Weights]:
    """Log odds of going overdue: a base, and a weight for each category of each factor.

    `history` has the factors, `n` (how many) and `bad` (how many of them went
    overdue).  Newton's method on its sums, with a small ridge that keeps rare
    categories near 0.  Without history everything is 0.
    """
    named = [F.coalesce(F.col(f).cast("string"), F.lit(UNKNOWN)).alias(f) for f in factors]
    counted = history.groupBy(*named).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    rows = sorted(map(tuple, counted.collect()))
    places = {key: i + 1 for i, key in enumerate(sorted({(f, row[i]) for row in rows for i, f in enumerate(factors)}))}
    if not rows:
        return 0.0, {f: {} for f in factors}
    known = np.zeros((len(rows), len(places) + 1))
    known[:, 0] = 1
    for number, row in enumerate(rows):
        known[number, [places[f, row[i]] for i, f in enumerate(factors)]] = 1
    n, bad = (np.array([row[i] for row in rows], float) for i in (-2, -1))
    penalty = np.full(len(places) + 1, RIDGE)
    penalty[0] = 1e-3
    weights = np.zeros(len(places) + 1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-known @ weights))
        slope = known.T @ (bad - n * chance) - penalty * weights
        step = np.linalg.solve((known.T * (n * chance * (1 - chance))) @ known + np.diag(penalty), slope)
        weights += step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-9:
            break
    found: Weights = {f: {} for f in factors}
    for (factor, category), place in places.items():
        found[factor][category] = float(weights[place])
    return float(weights[0]), found


def looked_up(category: str, values: dict, default) -> Column:
    """The value of a row's category, null among them, or `default` if it has none."""
    if not values:
        return F.lit(default)
    table = F.create_map(*(F.lit(x) for pair in values.items() for x in pair))
    return F.coalesce(F.try_element_at(table, F.coalesce(F.col(category).cast("string"), F.lit(UNKNOWN))), F.lit(default))


def chance_of(base: float, weights: Weights) -> Column:
    """Chance that a row with the factors' columns goes overdue; a category without history adds nothing."""
    odds = reduce(add, (looked_up(factor, known, 0.0) for factor, known in weights.items()), F.lit(base))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def instalments(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Every scheduled instalment with its due date and, if it was paid, when and whether it was flagged."""
    due = payment_schedule(loans).select(*PAYMENT, "due_date", F.lit(None).cast("date").alias("paid"), F.lit(None).cast("boolean").alias("status"))
    paid = payments.select(
        *LOAN, F.col("payment_number").cast("int").alias("payment_number"), F.lit(None).cast("date").alias("due_date"),
        F.to_date("payment_fact_date").alias("paid"), "status",
    )
    # by loan, so that what follows for a loan needs no further shuffle
    together = due.unionByName(paid).repartition(*LOAN).groupBy(*PAYMENT)
    return together.agg(*(F.max(c).alias(c) for c in ("due_date", "paid", "status"))).filter(F.col("due_date").isNotNull())


def coming_instalments(rows: DataFrame, start: dt.date, end: dt.date, known_by: dt.date | None = None) -> DataFrame:
    """Instalments due from `start` to `end` and not paid before `start`, with what the loan's history said on that day.

    Only loans with an earlier instalment take part.  `label` is 1 for an
    instalment that was late, short or not paid; given `known_by`, as it
    looked at the beginning of that day.
    """
    loan = Window.partitionBy(*LOAN)
    day = F.lit(start)
    was_due, was_paid = F.col("due_date") < day, F.coalesce(F.col("paid") < day, F.lit(False))
    due_so_far = F.count(F.when(was_due, 1)).over(loan)
    unpaid = F.max(F.when(was_due, F.col("payment_number"))).over(loan) - F.coalesce(F.max(F.when(was_paid, F.col("payment_number"))).over(loan), F.lit(0))
    flagged = F.count(F.when(was_paid & F.col("status"), 1)).over(loan)
    in_time = F.col("paid").isNotNull() & ~F.col("status")
    if known_by:
        in_time &= F.col("paid") < F.lit(known_by)
    return (
        rows.withColumn("_due", due_so_far)
        .withColumn("unpaid_months", F.least(F.greatest(unpaid, F.lit(0)), F.lit(4)))
        .withColumn("flagged_share", F.least(F.ceil(10 * flagged / F.greatest(due_so_far, F.lit(1))), F.lit(5)))
        .filter((F.col("_due") > 0) & F.col("due_date").between(day, F.lit(end)) & ~was_paid)
        .select(*PAYMENT, "due_date", "unpaid_months", "flagged_share", (~F.coalesce(in_time, F.lit(False))).cast("int").alias("label"))
    )


def upcoming_overdue_risk(
    loans: DataFrame, payments: DataFrame, borrowers: DataFrame, cutoff=dt.date(2025, 1, 1), horizon=dt.date(2025, 12, 31)
) -> DataFrame:
    """Chance that each coming instalment will be missed, late or short.

    The weights come from the same question asked as long before `cutoff` as
    the forecast reaches beyond it, answered with payments made before `cutoff`.
    """
    rows = instalments(loans, payments).checkpoint()
    # traits go onto loans first: a borrower with very many instalments is no hot key then
    traits = loans.select(*LOAN).join(borrowers.select("client_id", "gender", "education", "job_type", "region"), "client_id")
    earlier = cutoff - (horizon - cutoff) - dt.timedelta(1)
    past = coming_instalments(rows, earlier, cutoff - dt.timedelta(1), known_by=cutoff)
    base, weights = fit_weights(past.join(traits, LOAN, "left").withColumns({"n": F.lit(1), "bad": F.col("label")}), HISTORY_FACTORS)
    coming = coming_instalments(rows, cutoff, horizon).join(traits, LOAN, "left")
    return coming.select(*PAYMENT, "due_date", "label", chance_of(base, weights).alias("probability"))


def score_factors(borrowers: DataFrame, as_of: dt.date) -> DataFrame:
    """The scorecard's factors of each borrower as text."""
    band = age_band_label(scorecard_age("birth_date", as_of))
    return borrowers.withColumn("age_band", band).select("client_id", *(F.col(f).cast("string").alias(f) for f in SCORE_FACTORS))


def recalibrated_scorecard(borrowers: DataFrame, payments: DataFrame, cutoff=dt.date(2024, 1, 1)) -> DataFrame:
    """Scorecard points for every category, learned from payments made before `cutoff`.

    The category of least risk in each factor has 0 points; one without
    history counts like the average.
    """
    factors = score_factors(borrowers, cutoff)
    # a borrower's payments are counted before they meet the borrower
    history = payments.filter(F.to_date("payment_fact_date") < F.lit(cutoff)).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("status"), 1)).alias("bad")
    )
    _, weights = fit_weights(history.join(factors, "client_id"), SCORE_FACTORS)
    found = factors.select(F.explode(F.array(*(F.struct(F.lit(f).alias("factor"), F.col(f).alias("category")) for f in SCORE_FACTORS))).alias("c"))
    points = F.lit(None).cast("int")
    for factor, known in weights.items():
        least = min(known.values(), default=0.0)
        own = {category: round(POINTS_PER_UNIT * (weight - least)) for category, weight in known.items()}
        points = F.when(F.col("factor") == factor, looked_up("category", own, round(-POINTS_PER_UNIT * least))).otherwise(points)
    return found.select("c.*").distinct().withColumn("points", points)
