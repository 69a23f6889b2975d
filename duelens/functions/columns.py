"""Built-in Column expressions: everything here stays inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from duelens.schemas import AMOUNT_BUCKETS, TOP_BUCKET

# The batch number sits in the delivering file's base name: part_K/clients_K.json.
BATCH_PATTERN = r"_(\d+)\.json$"

INT_RANGES = {
    "smallint": (-32768, 32767),
    "int": (-2147483648, 2147483647),
    "bigint": (-9223372036854775808, 9223372036854775807),
}


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: str | Column, b: str | Column) -> Column:
    """Exact integer division (SQL `div`), truncating toward zero."""
    return F.call_function("div", col_(a), col_(b))


def batch_number(file_name: str | Column = "file_name", pattern: str = BATCH_PATTERN) -> Column:
    """Integer batch number taken from a file name; null when the name has none."""
    digits = F.regexp_extract(col_(file_name), pattern, 1)
    return F.when(digits != "", digits.try_cast("int"))


def period_of(ts: str | Column = "payment_date") -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col_(ts)), "month")


def amount_bucket(amount: str | Column = "loan_amount") -> Column:
    """Loan-size label of the monthly report."""
    amount = col_(amount)
    expr = None
    for edge, label in AMOUNT_BUCKETS:
        expr = F.when(amount < edge, F.lit(label)) if expr is None else expr.when(amount < edge, F.lit(label))
    return expr.otherwise(F.lit(TOP_BUCKET))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar days from `earlier` to `later` (negative when later is earlier)."""
    return F.datediff(F.to_date(col_(later)), F.to_date(col_(earlier)))


def flag_overdue() -> Column:
    """True for a payment made after its due date or below the loan's instalment."""
    late = F.col("payment_fact_date") > F.col("payment_date")
    return F.coalesce(late | (F.col("paid_fact_amount") < F.col("paid_amount")), F.lit(False))


def due_date(start: str | Column, number: str | Column) -> Column:
    """Due date of instalment `number`: start + (number - 1) months, clamped to the month end.

    Always counted from the start date, so a 31 January start gives 28/29
    February and then 31 March.
    """
    return F.add_months(F.to_date(col_(start)), (col_(number) - F.lit(1)).cast("int"))


def share_hundredths(part: str | Column, whole: str | Column) -> Column:
    """round(100 * part / whole, 2) * 100 as an exact long, halves away from zero.

    Integer arithmetic avoids the double rounding of a decimal division
    (23 of 160 is 14.375 and must give 14.38).  Null when whole is 0 or null.
    """
    p = col_(part).cast("long")
    w = col_(whole).cast("long")
    return F.when(w != 0, idiv(p * 20000 + w, w * 2))


def share_pct(part: str | Column, whole: str | Column) -> Column:
    """Percentage with two decimals, halves away from zero, as decimal(5,2)."""
    h = share_hundredths(part, whole)
    return (h.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")


def whole_in_range(value: str | Column, sql_type: str) -> Column:
    """True when a non-null number is whole and fits `sql_type`; null for null input."""
    lo, hi = INT_RANGES[sql_type]
    v = col_(value).cast("double")
    return (v == F.floor(v)) & (v >= F.lit(float(lo))) & (v <= F.lit(float(hi)))


def text_of(c: str | Column, kind: str | None = None) -> Column:
    """A value as text for change and drift listings: dates as YYYY-MM-DD,
    timestamps as YYYY-MM-DD HH:MM:SS, whole doubles without a trailing .0."""
    c = col_(c)
    if kind == "timestamp":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if kind == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def keyed_uniform(seed: int | str, *keys: str | Column) -> Column:
    """A reproducible draw in [0, 1) from a seed and row keys.

    Uses the first 8 hex digits of an md5 over the seed and the keys joined
    by a separator, so the draw depends only on the values, never on the
    partitioning or row order.
    """
    parts: Sequence[Column] = [F.lit(str(seed))] + [col_(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws("␟", *[F.coalesce(p, F.lit("␀")) for p in parts]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
