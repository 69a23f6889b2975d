"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenise.

Each stage takes what the one before it kept, as a written table, and returns
rows with the columns of the input; the last returns where each document stands
in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duelens.llm.decontamination import drop_contaminated
from duelens.llm.mixing import mix_documents
from duelens.llm.repetition import drop_repetitive
from duelens.llm.shingle_join import drop_near_duplicates
from duelens.llm.token_files import token_positions, tokenizer_path, write_token_files
from duelens.session import scratch_path


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_repetitive(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mix, and each document's place in them."""
    path = scratch_path(spark, "corpus-tokens")
    write_token_files(docs, path, tokenizer_path())
    return token_positions(spark, path)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", remove_benchmarks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`, each written to the shared scratch folder and read back."""
    folder = scratch_path(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
