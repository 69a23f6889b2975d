"""Batch files: reading one batch with lineage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelens.functions.columns import batch_number
from duelens.operators.checks import record_key
from duelens.sources.tables import Deliveries


def read_batch_files(deliveries: Deliveries, batch: int, load_ts: dt.datetime | None = None) -> DataFrame:
    """Every record of one batch's three files (repeats kept) with its entity,
    key text, source file name and one load time per file.  The tables were
    read with declared schemas, so a missing or mistyped column has already
    failed instead of turning into nulls."""
    ts = load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    parts = [
        ("clients", "borrowers", deliveries.borrowers),
        ("loans", "credits", deliveries.credits),
        ("payments", "repayments", deliveries.repayments),
    ]
    out = None
    for entity, table, df in parts:
        rows = df.filter(batch_number("file_name") == F.lit(batch)).select(
            F.lit(entity).alias("entity"),
            "client_id",
            record_key(table).alias("record_key"),
            "file_name",
            F.lit(ts).cast("timestamp_ntz").alias("load_ts"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out
