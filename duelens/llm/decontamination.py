"""Find benchmark passages in training texts with a positional inverted index.

The index stores a posting (text, position) for every training word that a
benchmark uses, with a hash of the word after it.  A window of benchmark words
is looked up by pairs of neighbouring words: as one changed word breaks one of
its separate pairs at most, looking up one pair more than words may change finds
every near match, and the rarest pairs give few places.  There the offset-adjusted
postings of the words around are intersected.  Windows with all words in place are
exact phrases; with most in place, near ones.  All steps are joins and
aggregations on evenly spread keys, run by Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duelens.session import scratch_path

WINDOW = 10
NEAR_WORDS = 8  # words of a full window in place that make a near match
# ASCII letters and digits and all other characters make words; the rest of ASCII separates them.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def cut_words(text: Column) -> Column:
    """Words of a text, with an empty one in front if the text begins with a separator."""
    return F.split(text, f"[{SEPARATORS}]+")


def row_key(id_: Column, text: Column) -> Column:
    """Tells rows apart even where ids repeat or are null; equal rows share it."""
    return F.xxhash64(id_, text)


def benchmark_terms(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item_id, terms): each item's words, A-Z in lower case; items without words are left out, repeated ones kept once."""
    words = F.filter(cut_words(F.translate(benchmark[text_col], UPPER, LOWER)), lambda w: w != "")
    items = benchmark.select(benchmark[id_col].cast("string").alias("item_id"), words.alias("terms"))
    return items.where(F.size("terms") > 0).distinct()


def build_index(docs: DataFrame, terms: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write and return the postings (row, pos, term, next) of every word of `docs` that `terms` (term, word) has."""
    spark = docs.sparkSession
    text = docs[text_col]
    cut = docs.select(row_key(docs[id_col], text).alias("row"), cut_words(text).alias("raw"))
    after = F.slice("raw", 2, (1 << 31) - 1).alias("after")
    words = cut.select("row", "raw", after).select("row", F.posexplode(F.arrays_zip("raw", "after")).alias("pos", "pair"))
    words = words.select("row", "pos", "pair.raw", "pair.after")
    # words are looked up in lower case; only A-Z may differ, which the second condition makes sure of
    known = terms.withColumn("folded", F.lower("word"))
    same = (F.col("raw") == F.col("word")) | (F.translate("raw", UPPER, LOWER) == F.col("word"))
    words.join(known, (F.lower("raw") == F.col("folded")) & same).select(
        "row", "pos", "term", F.hash(F.translate("after", UPPER, LOWER)).alias("next")
    ).write.parquet(path)
    return spark.read.parquet(path)


def place_terms(items: DataFrame, terms: DataFrame) -> DataFrame:
    """(entry, item_id, n_terms, size, place, term, next): each item's words by place; `size` is that of its windows."""
    n_terms = F.size("terms")
    placed = items.select(F.xxhash64("item_id", "terms").alias("entry"), "item_id", "terms", F.posexplode("terms").alias("place", "word"))
    return placed.join(terms, "word").select(
        "entry", "item_id", n_terms.alias("n_terms"), F.least(n_terms, F.lit(WINDOW)).alias("size"), "place", "term",
        F.hash(F.get("terms", F.col("place") + 1)).alias("next"),
    )


def rarest_pairs(places: DataFrame, index: DataFrame) -> DataFrame:
    """The places whose word and next word are among the rarest separate pairs of a window, one more than words may change."""
    pairs = places.where(F.col("place") < F.col("n_terms") - 1)
    counts = index.join(pairs.select("term", "next").distinct(), ["term", "next"]).groupBy("term", "next").agg(F.count(F.lit(1)).alias("n"))
    place, last = F.col("place"), F.col("n_terms") - F.col("size")
    windows = F.sequence(place, F.greatest(place - F.col("size") + 2, place % 2), F.lit(-2))
    rank = F.row_number().over(Window.partitionBy("entry", "window").orderBy(F.coalesce("n", F.lit(0)), "place"))
    return (
        pairs.join(counts, ["term", "next"], "left").withColumn("window", F.explode(windows)).where(F.col("window") <= last)
        .withColumn("rank", rank).where(F.col("rank") <= F.greatest(F.col("size") - NEAR_WORDS, F.lit(0)) + 1)
        .where("n > 0").select("entry", "n_terms", "size", "place", "term", "next").distinct()
    )


def match_windows(index: DataFrame, items: DataFrame, terms: DataFrame) -> DataFrame:
    """(row, item_id, start, size, exact): places where a window's words stand in order, all or NEAR_WORDS of them."""
    spark = index.sparkSession
    folder = scratch_path(spark, "benchmark-search")
    # written tables have known sizes, so they are copied to executors only if small
    place_terms(items, terms).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    rarest_pairs(places, index).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    # an item laid over a text so that a pair meets its like; all windows with the pair are compared
    around = F.sequence(
        F.greatest(F.col("place") - F.col("size") + 2, F.lit(0)), F.least(F.col("place") + F.col("size") - 1, F.col("n_terms") - 1)
    )
    expected = (
        index.join(pairs, ["term", "next"])
        .groupBy("row", "entry", (F.col("pos") - F.col("place")).alias("shift")).agg(F.collect_set(around).alias("around"))
        .select("row", "entry", "shift", F.explode(F.array_distinct(F.flatten("around"))).alias("place"))
        .join(places.drop("next"), ["entry", "place"]).withColumn("pos", F.col("shift") + F.col("place"))
    )
    overlay = ["row", "entry", "item_id", "shift", "n_terms", "size"]
    least = F.least(F.col("size"), F.lit(NEAR_WORDS))
    in_place = (
        expected.join(index.drop("next"), ["row", "pos", "term"])
        .groupBy(*overlay).agg(F.collect_set("place").alias("places")).where(F.size("places") >= least)
        .select(*overlay, F.explode("places").alias("place"))
    )
    windows = F.sequence(
        F.greatest(F.col("place") - F.col("size") + 1, F.lit(0)), F.least(F.col("place"), F.col("n_terms") - F.col("size"))
    )
    found = (
        in_place.select(*overlay, F.explode(windows).alias("window"))
        .groupBy(*overlay, "window").agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= least)
        .select("row", "item_id", (F.col("shift") + F.col("window")).alias("start"), "size", (F.col("found") == F.col("size")).alias("exact"))
    )
    single = index.join(places.where("n_terms = 1").drop("next"), "term")
    return found.union(single.select("row", "item_id", F.col("pos").alias("start"), "size", F.lit(True)))


def search_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Exact and near places of benchmark windows in `docs` (see `match_windows`), written to the scratch folder."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "benchmark-index")
    items = benchmark_terms(benchmark)
    items.select(F.explode("terms").alias("word")).distinct().withColumn(
        "term", F.monotonically_increasing_id()
    ).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    index = build_index(docs, terms, f"{folder}/postings", id_col, text_col)
    match_windows(index, items, terms).write.parquet(f"{folder}/matches")
    return spark.read.parquet(f"{folder}/matches")


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: words, words inside exact windows, the items found and a digest of their ids.

    `n_near` counts items found only with some words changed.  A null or empty
    text has no words and no items.  Equal rows get equal results; rows that
    share only an id are judged apart.  An empty benchmark contaminates nothing.
    """
    found = search_benchmark(docs, benchmark, id_col, text_col)
    exact = found.where("exact")
    covered = F.explode(F.sequence("start", F.col("start") + F.col("size") - 1))
    hits = exact.select("row", covered.alias("pos")).distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    per_item = found.groupBy("row", "item_id").agg(F.max("exact").alias("exact"))
    items = per_item.groupBy("row").agg(
        F.sort_array(F.collect_list(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
        F.count_if(~F.col("exact")).alias("n_near"),
    )
    text = docs[text_col]
    rows = docs.select(
        docs[id_col].alias("doc_id"), row_key(docs[id_col], text).alias("row"),
        F.coalesce(F.regexp_count(text, F.lit(f"[^{SEPARATORS}]+")), F.lit(0)).cast("long").alias("n_words"),
    )
    listed = F.coalesce(F.col("items"), F.array().cast("array<string>"))
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0))
    return rows.join(hits, "row", "left").join(items, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the rows that hold a whole benchmark window; all columns as they are."""
    dirty = search_benchmark(docs, benchmark, id_col, text_col).where("exact").select("row").distinct()
    path = scratch_path(docs.sparkSession, "contaminated")
    dirty.write.parquet(path)
    # a written table has a known size, so it is copied to executors only if small
    known = docs.sparkSession.read.parquet(path).withColumnRenamed("row", "_contaminated_row")
    return docs.join(known, row_key(docs[id_col], docs[text_col]) == known["_contaminated_row"], "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination_report(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
