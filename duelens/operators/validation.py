"""Per-record validity rules, evaluated as Column expressions in one pass.

A record's reason is the first rule it breaks, in this order:
'not_null', 'domain', 'type'.  Conflicts and orphans depend on other records
and are decided in `duelens.operators.acceptance`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from duelens.functions.columns import whole_in_range
from duelens.schemas import (
    BORROWER_MANDATORY,
    CREDIT_COLUMNS,
    DOMAINS,
    NARROWED,
    REPAYMENT_COLUMNS,
)

MANDATORY = {
    "borrowers": BORROWER_MANDATORY,
    "credits": CREDIT_COLUMNS,
    "repayments": REPAYMENT_COLUMNS,
}


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def missing_value(table: str) -> Column:
    """True when a mandatory column of the record is null."""
    return _any([F.col(c).isNull() for c in MANDATORY[table]])


def outside_domain() -> Column:
    """True when an enumerated borrower column holds a value that is not exactly
    one of its labels; a null passes (mandatory ones are caught as not_null)."""
    return _any([F.coalesce(~F.col(c).isin(*labels), F.lit(False)) for c, labels in DOMAINS.items()])


def misfit_number(table: str) -> Column:
    """True when a narrowed numeric column holds a non-whole or out-of-range value."""
    return _any(
        [F.coalesce(~whole_in_range(c, t), F.lit(False)) for c, t in NARROWED[table].items()]
    )


def record_reason(table: str) -> Column:
    """First failing record-level rule, or null for a record that passes them."""
    reason = F.when(missing_value(table), F.lit("not_null"))
    if table == "borrowers":
        reason = reason.when(outside_domain(), F.lit("domain"))
    return reason.when(misfit_number(table), F.lit("type"))


def narrowed(table: str, columns) -> list[Column]:
    """Select list that casts the narrowed numeric columns to their declared types."""
    casts = NARROWED[table]
    return [F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in columns]
