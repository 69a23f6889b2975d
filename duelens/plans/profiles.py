"""Typical debtors: combinations of traits with more overdue payments than any of their parts."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelens.plans.dashboard import mart_traits

MOST_TRAITS = 3


def _exact(column: str) -> Column:
    """A count as a number whose products are exact."""
    return F.col(column).cast("decimal(18,0)")


def debtor_profiles(mart: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Choices of two or three traits, one value each, that single out debtors.

    A profile fits at least `min_share` of the mart's borrowers, and its share
    of overdue payments is higher than without any one of its traits.  A null
    is a value of its own.

    Payments are counted by borrower and traits first, which leaves a few rows
    even of a borrower with very many payments.  These are then dealt by
    borrower, so that the rows of all profiles are made, and each profile's
    borrowers counted, without moving them.
    """
    names = [name for name, _ in mart_traits()]
    counts = (F.sum("payments").alias("payments"), F.sum("overdue").alias("overdue"))
    by_client = (
        mart.select("client_id", F.col("status").cast("int").alias("overdue"), *[v.cast("string").alias(n) for n, v in mart_traits()])
        .groupBy("client_id", *names)
        .agg(F.count(F.lit(1)).alias("payments"), F.sum(F.coalesce("overdue", F.lit(0))).alias("overdue"))
        .repartition("client_id")
    )
    part = {name: F.concat(F.lit(name), F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit(""))) for name in names}
    choices = [F.array(*[part[n] for n in some]) for size in range(1, MOST_TRAITS + 1) for some in combinations(names, size)]
    everyone = F.array().cast("array<string>")
    groups = (
        by_client.select("client_id", "payments", "overdue", F.explode(F.array(everyone, *choices)).alias("parts"))
        .groupBy("client_id", "parts")
        .agg(*counts)
        .groupBy("parts")
        .agg(F.count(F.lit(1)).alias("clients"), *counts)
        .checkpoint()
    )
    whole = groups.filter(F.size("parts") == 0).first()  # none for a mart without rows
    everybody, all_share = (whole["clients"], whole["overdue"] / whole["payments"]) if whole else (0, 0.0)
    # what is left when a trait is taken out fits at least as many borrowers, so it is among these too
    common = groups.filter(F.col("clients") >= F.lit(ceil(Fraction(str(min_share)) * everybody)))
    rest = common.select(F.col("parts").alias("rest"), F.col("payments").alias("rest_payments"), F.col("overdue").alias("rest_overdue"))
    without_one = F.transform("parts", lambda left_out: F.filter("parts", lambda p: p != left_out))
    higher = _exact("overdue") * _exact("rest_payments") > _exact("rest_overdue") * _exact("payments")
    chosen = (
        common.filter(F.size("parts") > 1)
        .withColumn("rest", F.explode(without_one))
        .join(rest, "rest")
        .groupBy("parts", "clients", "payments", "overdue")
        .agg(F.bool_and(higher).alias("stands_out"))
        .filter("stands_out")
    )
    share = F.col("overdue") / F.col("payments")
    return chosen.select(
        F.concat_ws("; ", "parts").alias("profile"), "clients", "payments", F.col("overdue").alias("overdue_payments"),
        share.alias("share"), (share / F.lit(all_share)).alias("lift"),
    )
