"""Repair category labels whose meaning is beyond doubt.

A borrower record is refused when a category isn't exactly one of its labels.
Where it differs only in case, in Unicode normal form, in white space at its
ends or in the length of inner white space, or where it is a gender code, the
label is what was meant.  Nothing else is guessed.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelens.schemas import DOMAINS, GENDER_LABELS

GENDER_CODES = dict(zip(("m", "f"), GENDER_LABELS, strict=True))  # Latin letters

REPAIR_SCHEMA = "file_name string, client_id bigint, column_name string, old_value string, new_value string, batch int"


def _plain(value: Column) -> Column:
    """The value as it is compared: lower case, letters of the labels composed, single blanks inside and none around."""
    value = F.trim(F.regexp_replace(F.lower(value), r"(?U)\s+", " "))
    letters = sorted({letter for labels in DOMAINS.values() for label in labels for letter in label.lower()})
    for letter in letters:
        parts = unicodedata.normalize("NFD", letter)
        if parts != letter:
            value = F.replace(value, F.lit(parts), F.lit(letter))
    return value


def meant_label(column: str) -> Column:
    """The label that the column's value stands for; the value itself where that isn't certain."""
    meanings = {label.lower(): label for label in DOMAINS[column]} | (GENDER_CODES if column == "gender" else {})
    labels = F.create_map(*[F.lit(text) for pair in meanings.items() for text in pair])
    return F.coalesce(F.try_element_at(labels, _plain(F.col(column))), F.col(column))


def repair_labels(borrowers: DataFrame) -> DataFrame:
    """The records with every label that is certain."""
    return borrowers.withColumns({column: meant_label(column) for column in DOMAINS})


def label_repairs(borrowers: DataFrame) -> DataFrame:
    """What `repair_labels` changes: one row per file, borrower, column, old and new value.  `borrowers` has a batch column."""
    changes = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), meant_label(c).alias("new_value")) for c in DOMAINS]
    )
    return (
        borrowers.select("file_name", "client_id", "batch", F.inline(changes))
        .filter(F.col("old_value") != F.col("new_value"))
        .select("file_name", "client_id", "column_name", "old_value", "new_value", "batch")
        .distinct()
    )


def repair_effects(repairs: DataFrame, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per borrower with a repaired record: since which batch it is accepted, and its loans and payments, without and with repairs.

    `before` and `after` hold the core tables clients (the snapshots of all batches), loans and payments of two warehouses.
    """
    out = repairs.groupBy("client_id").agg(F.countDistinct("file_name").alias("repaired_files"))
    repaired = out.select("client_id")
    for when, tables in (("before", before), ("after", after)):
        for table, value in (("clients", F.min("batch").cast("int")), ("loans", F.count(F.lit(1))), ("payments", F.count(F.lit(1)))):
            name = f"batch_{when}" if table == "clients" else f"{table}_{when}"
            own = tables[table].join(repaired, "client_id", "left_semi").groupBy("client_id").agg(value.alias(name))
            out = out.join(own, "client_id", "left")
    counts = [f"{table}_{when}" for table in ("loans", "payments") for when in ("before", "after")]
    return out.select("client_id", "repaired_files", "batch_before", "batch_after", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
