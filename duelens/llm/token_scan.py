"""Count documents and tokens in flat token files that have no index.

A flat file is token ids as integers of one width (`id_type`, as numpy names it:
"<u4" by default, "<u2" or ">u2" for vocabularies of up to 65,536 ids), with an
end-of-document id after each document.  Files are cut into blocks; numpy finds
the end ids of each block at once.  A document that crosses blocks is stitched
by a prefix scan over the blocks' summaries: how many ids came before, and where
the last end id stood.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ID_TYPE = "<u4"
BLOCK_IDS = 1 << 20


def find_ends(spark: SparkSession, path: str, end_id: int, block_ids: int = BLOCK_IDS, id_type: str = ID_TYPE) -> DataFrame:
    """(file, block, n_ids, ends) of each block: the places of the end ids in it.  A file may hold up to 2 GB."""
    width = block_ids * np.dtype(id_type).itemsize
    first = F.sequence(F.lit(0), F.greatest(F.ceil(F.octet_length("content") / width) - 1, F.lit(0)).cast("int"))
    cut = F.substring(F.col("content"), F.col("block") * width + 1, F.lit(width))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(block.as_buffer(), id_type) for block in batch.column("bytes")]
            ends = [np.flatnonzero(x == end_id).astype(np.int32) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array(ends, pa.list_(pa.int32()))],
                names=["file", "block", "n_ids", "ends"],
            )

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    # blocks are cut one at a time, so a task holds a file once
    blocks = files.select(F.col("path").alias("file"), "content", F.explode(first).alias("block")).select("file", "block", cut.alias("bytes"))
    return blocks.mapInArrow(scan, "file string, block int, n_ids long, ends array<int>")


def count_tokens(
    spark: SparkSession, path: str, end_id: int, block_ids: int = BLOCK_IDS, id_type: str = ID_TYPE
) -> DataFrame:
    """One row per document of the files under `path`: file, place (from 0), start and n_tokens, both without end ids' own count.

    `start` is the document's first id in its file.  Ids after the last end id
    make a last document; an end id straight after another, an empty one.
    """
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = find_ends(spark, path, end_id, block_ids, id_type)
    shifted = (
        blocks.withColumn("offset", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
        .withColumn("last", F.lead("block").over(order).isNull())
        .withColumn("total", F.col("offset") + F.col("n_ids"))
        .withColumn("ends", F.transform("ends", lambda end: end + F.col("offset")))
    )
    stitched = (
        shifted.withColumn("previous", F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(-1)))
        .withColumn("place", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
        .withColumn("reached", F.coalesce(F.try_element_at("ends", F.lit(-1)), F.col("previous")))
        .withColumn("ends", F.when(F.col("last") & (F.col("reached") < F.col("total") - 1), F.concat("ends", F.array("total"))).otherwise(F.col("ends")))
    )
    starts = F.concat(F.array(F.col("previous") + 1), F.transform("ends", lambda end: end + 1))
    return stitched.select(
        "file", "place", starts.alias("starts"), F.posexplode("ends").alias("i", "end")
    ).select(
        "file", (F.col("place") + F.col("i")).alias("place"), F.get("starts", "i").alias("start"),
        (F.col("end") - F.get("starts", "i")).alias("n_tokens"),
    )
