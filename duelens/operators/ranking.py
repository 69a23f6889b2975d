"""Global row numbers without a single-task sort.

`Window.orderBy(...)` with no partition moves every row into one task.
Instead the rows are range-partitioned on the full ordering (sampled bounds
split even a heavily repeated leading value, because the later sort columns
break it up), sorted inside each partition, and numbered with a per-partition
offset taken from a tiny table of partition sizes.  The sorted frame is
checkpointed first so both passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duelens.session import checkpoint_root


def global_rank(df: DataFrame, order: list[str | Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add `rank_col` = 1..n following `order`, which must be a total order
    (unique across rows) for the numbering to be reproducible."""
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sorted_ = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = sorted_.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # one row per partition: its size is bounded by the partition count
    return (
        sorted_.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("long"))
        .drop("_pid", "_mid", "_first", "_offset")
    )
