"""Mix sources to target weights, with no source seen more than a set number of times.

Targets come from capped water-filling: words are shared out by weight, a
source that would exceed its cap is clamped to it, and the excess is shared
again by weight until none exceeds.  Each round is one small aggregation over
the sources.  A source's target is then met with whole passes over all its
documents plus a seeded random part of them: documents are drawn in the order
of a keyed hash up to the point where the drawn words come nearest the target.
That point is a single hash value per source, so drawing is a plain comparison
on each row and a hot source needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from duelens.session import scratch_path

MAX_PASSES = 2.0
WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
SEED = 17
# Draw order is first summed over so many ranges of the hash; only one range per source is sorted.
DRAW_RANGES = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw_key(id_: Column, text: Column, seed: int) -> Column:
    """Seeded position of a row in the draw, 0 to 2^62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_, F.length(text)), 2)


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """`sources` (source, source_size) with `weight`: sources by code point, null last, take the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.array(*map(F.lit, weights))
    return sources.withColumn("weight", F.element_at(turn, ((place - 1) % len(weights) + 1).cast("int")))


def fill_to_weights(weighted: DataFrame, total: float, max_passes: float = MAX_PASSES) -> DataFrame:
    """`weighted` (source, source_size, weight) with `target`: shares of `total` by weight, capped at `max_passes` sizes.

    A total above all caps together gives every source its cap.
    """
    cap = F.col("source_size") * F.lit(max_passes)
    level = 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        capped, open_weight = weighted.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weight or total <= capped:
            break
        raised = (total - capped) / open_weight
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return weighted.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def plan_mix(
    docs: DataFrame,
    share: float = MIX_SHARE,
    max_passes: float = MAX_PASSES,
    weights: tuple[float, ...] = WEIGHTS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """(rows, sources): each row's id, source, size and draw key; each source's target, whole passes and last drawn key.

    The mix takes `share` times all words.  Both tables are written to the
    shared scratch folder, so later steps don't read the texts again.
    """
    spark = docs.sparkSession
    text = docs[text_col]
    folder = scratch_path(spark, "mix")
    docs.select(
        docs[id_col].alias("id"),
        docs[source_col].alias("source"),
        word_count(text).alias("size"),
        _draw_key(docs[id_col], text, seed).alias("key"),
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    cyclic_weights(sizes, weights).write.parquet(f"{folder}/weighted")
    weighted = spark.read.parquet(f"{folder}/weighted")
    words = weighted.agg(F.sum("source_size")).first()[0] or 0
    passes = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    targets = fill_to_weights(weighted, share * words, max_passes).withColumn("whole", F.floor(passes).cast("int"))
    part = targets.withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))

    span = F.lit((1 << 62) // DRAW_RANGES)
    ranged = rows.withColumn("range", F.floor(F.col("key") / span).cast("int"))
    in_order = Window.partitionBy("source").orderBy("range")
    edge = (
        ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        .join(part.select(F.col("source").alias("of"), "part"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("before") < F.col("part")) & (F.col("before") + F.col("words") >= F.col("part")))
        .select("of", F.col("range").alias("edge"), "before", "part")
    )
    by_key = Window.partitionBy("source").orderBy("key")
    drawn = (
        ranged.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("edge")))
        .groupBy("source", "key", "before", "part").agg(F.sum("size").alias("size"))
        .withColumn("sum", F.col("before") + F.sum("size").over(by_key))
        # a row is drawn if that brings the sum nearer to the part
        .withColumn("taken", F.col("sum") - F.col("size") / 2 <= F.col("part"))
        .groupBy("source")
        .agg(F.max(F.when(F.col("taken"), F.col("key"))).alias("last"), F.min("key").alias("first"))
        .select(F.col("source").alias("of"), F.coalesce("last", F.col("first") - 1).alias("last"))
    )
    targets.join(drawn, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "whole", F.coalesce("last", F.lit(-1)).alias("last")
    ).write.parquet(f"{folder}/sources")
    return rows, spark.read.parquet(f"{folder}/sources")


def _copies(whole: Column, key: Column, last: Column) -> Column:
    return whole + (key <= last).cast("int")


def mix_report(docs: DataFrame, **settings: object) -> DataFrame:
    """One row per row of `docs`: doc_id, size, source_size, target and taken (words the mix takes, repeats counted).

    Null texts have no words; a null source is a source of its own, the last
    in order.  Rows that repeat an id and a text are drawn together.  An empty
    table gives an empty report.  The same seed gives the same mix.
    """
    rows, sources = plan_mix(docs, **settings)
    plan = sources.withColumnRenamed("source", "of")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * _copies(F.col("whole"), F.col("key"), F.col("last"))).alias("taken"),
    )


def mix_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings: object
) -> DataFrame:
    """The mix itself: rows of `docs`, all columns as they are, each as often as the mix takes it (0 times or more)."""
    seed = settings.get("seed", SEED)
    _, sources = plan_mix(docs, id_col=id_col, text_col=text_col, source_col=source_col, **settings)
    plan = sources.select(F.struct("source", "whole", "last").alias("_mix_plan"))
    copies = _copies(F.col("_mix_plan.whole"), _draw_key(docs[id_col], docs[text_col], seed), F.col("_mix_plan.last"))
    return (
        docs.join(plan, docs[source_col].eqNullSafe(F.col("_mix_plan.source")))
        .withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(0), copies)))
        .drop("_mix_plan", "_mix_copy")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document."""
    return mix_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
