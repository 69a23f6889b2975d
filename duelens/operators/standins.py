"""Reproducible stand-in data: weighted categories, masked values and
pseudonymous identifiers, all keyed on row values and a seed so the result
never depends on partitioning or row order."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelens.functions.columns import keyed_uniform
from duelens.operators.ranking import global_rank

# Default category weights: number of loans a borrower holds.
LOAN_COUNT_WEIGHTS = (("1", 0.70), ("2", 0.15), ("3", 0.10), ("4", 0.04), ("5", 0.01))
MASKED_COLUMNS = ("count_of_children", "region", "family_status", "address", "phone")

PASSPORT_SPACE = 10**10
LOAN_CODE_SPACE = 26**3 * 10**5


def weighted_assign(df: DataFrame, key: str, seed: int, weights: Sequence[tuple[str, float]] = LOAN_COUNT_WEIGHTS, out: str = "category") -> DataFrame:
    """Give each row a category drawn with the given weights from a keyed draw."""
    total = float(sum(w for _, w in weights))
    u = keyed_uniform(seed, key)
    expr = None
    edge = 0.0
    live = [(c, w) for c, w in weights if w > 0]
    for i, (cat, w) in enumerate(live):
        edge += w / total
        cond = u < F.lit(edge) if i < len(live) - 1 else F.lit(True)
        expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
    return df.withColumn(out, expr)


def mask_nulls(df: DataFrame, key: str, seed: int, columns: Sequence[str] = MASKED_COLUMNS, share: float = 0.2) -> DataFrame:
    """Set each chosen column to null with probability `share`, decided per
    (key, column) from the seed."""
    out = df
    for c in columns:
        keep = keyed_uniform(seed, key, F.lit(c)) >= F.lit(share)
        out = out.withColumn(c, F.when(keep, F.col(c)))
    return out


def _affine(seed: int, label: str, space: int, factors: Sequence[int]) -> tuple[int, int]:
    """A multiplier coprime with `space` and an offset, both derived from the seed."""
    digest = hashlib.sha256(f"{seed}:{label}".encode()).digest()
    a = int.from_bytes(digest[:8], "big") % space
    b = int.from_bytes(digest[8:16], "big") % space
    while a == 0 or any(a % f == 0 for f in factors):
        a = (a + 1) % space
    return a, b


def _permute(rank: Column, seed: int, label: str, space: int, factors: Sequence[int]) -> Column:
    a, b = _affine(seed, label, space, factors)
    x = (rank - F.lit(1)).cast("decimal(38,0)")
    return F.pmod(x * F.lit(a).cast("decimal(38,0)") + F.lit(b).cast("decimal(38,0)"), F.lit(space).cast("decimal(38,0)")).cast("long")


def passport_code(n: Column) -> Column:
    digits = F.lpad(n.cast("string"), 10, "0")
    return F.concat_ws(" ", F.substring(digits, 1, 2), F.substring(digits, 3, 2), F.substring(digits, 5, 6))


def loan_code(n: Column) -> Column:
    letters = F.floor(n / F.lit(10**5)).cast("long")
    num = F.pmod(n, F.lit(10**5))

    def letter(v: Column) -> Column:
        return F.char((F.lit(65) + v).cast("long"))

    l1 = F.floor(letters / F.lit(676)).cast("long")
    l2 = F.pmod(F.floor(letters / F.lit(26)).cast("long"), F.lit(26))
    l3 = F.pmod(letters, F.lit(26))
    return F.concat(letter(l1), letter(l2), letter(l3), F.lit("-"), F.lpad(num.cast("string"), 5, "0"))


def pseudonym_map(values: DataFrame, column: str, seed: int, kind: str) -> DataFrame:
    """One stand-in per distinct value, never itself an original value.

    Distinct values are ranked by a keyed hash (distributed global rank).
    Candidate codes are a seeded permutation of the code space; twice as many as
    values are made and the originals among them left out, and the values take
    what is left in turn, so the map is one-to-one."""
    distinct = values.select(F.col(column).alias("original")).filter(F.col("original").isNotNull()).distinct()
    keyed = distinct.withColumn("_h", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("original")), 256))
    ranked = global_rank(keyed, ["_h", "original"])
    if kind == "passport":
        code = passport_code(_permute(F.col("id"), seed, kind, PASSPORT_SPACE, (2, 5)))
    else:
        code = loan_code(_permute(F.col("id"), seed, kind, LOAN_CODE_SPACE, (2, 5, 13)))
    candidates = values.sparkSession.range(1, 2 * ranked.count() + 1).select("id", code.alias("stand_in"))
    free = candidates.join(distinct, F.col("stand_in") == F.col("original"), "left_anti")
    return global_rank(free, ["id"]).join(ranked, "rank").select(F.lit(kind).alias("kind"), "original", "stand_in")


def pseudonymous_ids(borrowers: DataFrame, loans: DataFrame, seed: int) -> DataFrame:
    return pseudonym_map(borrowers, "passport", seed, "passport").unionByName(pseudonym_map(loans, "loan_name", seed, "loan"))


def stand_in_text(prefix: str, seed: int, *keys: str) -> Column:
    """Neutral replacement text derived from row keys (never the original)."""
    return F.concat(F.lit(prefix), F.substring(F.sha2(F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]), 256), 1, 12))


def anonymized_copy(borrowers: DataFrame, loans: DataFrame, payments: DataFrame, seed: int) -> dict[str, DataFrame]:
    """Copies with passports and loan names mapped one-to-one (the same loan
    name maps the same everywhere) and fio, address and phone replaced by
    stand-in text; null stays null; every other value is unchanged."""
    passports = pseudonym_map(borrowers, "passport", seed, "passport").select(
        F.col("original").alias("passport"), F.col("stand_in").alias("_p")
    )
    names = pseudonym_map(loans, "loan_name", seed, "loan").select(
        F.col("original").alias("loan_name"), F.col("stand_in").alias("_l")
    )
    b = borrowers.join(passports, "passport", "left").withColumn("passport", F.col("_p")).drop("_p")
    for c, prefix in (("fio", "person-"), ("address", "address-"), ("phone", "phone-")):
        b = b.withColumn(c, F.when(F.col(c).isNotNull(), stand_in_text(prefix, seed, "client_id")))
    lo = loans.join(names, "loan_name", "left").withColumn("loan_name", F.col("_l")).drop("_l")
    p = payments.join(names, "loan_name", "left").withColumn("loan_name", F.col("_l")).drop("_l")
    return {"borrowers": b.select(*borrowers.columns), "loans": lo.select(*loans.columns), "payments": p.select(*payments.columns)}
