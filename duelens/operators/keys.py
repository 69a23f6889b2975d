"""Surrogate keys: unique, increasing by batch, deterministic, never a one-task sort.

Rows are spread over hash buckets of their business key.  A tiny table of
row counts per (batch, bucket) -- its size is bounded by batches x buckets,
not by the data -- gives each bucket an offset; inside a bucket rows are
numbered by key.  The numbering depends only on the data, so a rerun after a
lost executor gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096
ROW_BITS = (1 << 33) - 1  # the part of monotonically_increasing_id that counts the rows of a partition


def assign_surrogate_key(
    df: DataFrame,
    key_cols: list[str],
    batch_col: str = "batch",
    start: int | Column = 1,
    buckets: int = DEFAULT_BUCKETS,
    id_col: str = "id",
    in_place: bool = False,
) -> DataFrame:
    """Add `id_col`: distinct longs from `start` on; every row of a later batch
    gets a larger id than every row of an earlier batch.

    With `in_place`, the rows of one batch, read from a checkpoint, are
    numbered in the order in which they lie there and aren't moved or sorted.
    """
    if in_place:
        placed = df.withColumn("_bucket", F.spark_partition_id()).withColumn("_rn", F.monotonically_increasing_id().bitwiseAND(ROW_BITS) + 1)
        return _with_offsets(placed, ["_bucket"], start, id_col, once=True)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets)).cast("int")
    keyed = df.withColumn("_bucket", bucket)
    numbered = keyed.withColumn(
        "_rn",
        F.row_number().over(Window.partitionBy(batch_col, "_bucket").orderBy(*[F.col(c) for c in key_cols])),
    )
    return _with_offsets(numbered, [batch_col, "_bucket"], start, id_col)


def _with_offsets(numbered: DataFrame, group: list[str], start: int | Column, id_col: str, once: bool = False) -> DataFrame:
    """Ids from the rows' numbers `_rn` within their group; `once` counts the groups now, not in each use."""
    counts = numbered.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(F.broadcast(offsets.checkpoint() if once else offsets), group)
        .withColumn(id_col, (start_col + F.col("_offset") + F.col("_rn") - F.lit(1)).cast("long"))
        .drop("_bucket", "_rn", "_offset")
    )
