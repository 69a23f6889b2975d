"""Read the delivered record tables with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from duelens.schemas import ENTITY_FILES, RAW_SCHEMAS
from duelens.sources.json_records import read_record_files

FOOTER_TASKS = 200


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table (`<data_dir>/<name>.parquet`) and conform it to
    its declared schema.  A missing column or one of another type is an error,
    never a column of nulls."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    return conform_columns(df, schema, name)


def check_every_file(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if a file of the table lacks a declared column or has another type.

    Reading takes the columns from one file and fills in nulls where another
    lacks them.  Tasks read the footers, so one job does for any number of
    files.  Files in a store that only Spark can open are checked one by one.
    """
    schema = RAW_SCHEMAS[name]
    declared = [(f.name, f.dataType.simpleString()) for f in schema.fields]

    def misfits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(file, _misfit(file, declared)) for file in batch.column(0).to_pylist()]
            kept = [pair for pair in found if pair[1] != ""]
            yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in kept], pa.string()) for i in (0, 1)], names=["file", "misfit"])

    files = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).inputFiles()
    listed = spark.createDataFrame([(file,) for file in files], "file string").repartition(min(len(files), FOOTER_TASKS) or 1)
    for row in listed.mapInArrow(misfits, "file string, misfit string").collect():
        if row["misfit"]:
            raise ValueError(f"{row['file']}: {row['misfit']}")
        conform_columns(spark.read.parquet(row["file"]), schema, row["file"])


def _misfit(file: str, declared: list[tuple[str, str]]) -> str | None:
    """What is wrong with a file's columns: nothing is an empty text, None means that it can't be opened here."""
    try:
        store, path = fs.FileSystem.from_uri(file)
        with store.open_input_file(path) as source:
            have = pq.read_schema(source)
    except (OSError, pa.ArrowInvalid, ImportError):
        return None
    kinds = {f.name: f.dataType.simpleString() for f in from_arrow_schema(have, prefer_timestamp_ntz=True)}
    missing = [column for column, _ in declared if column not in kinds]
    wrong = [f"{column} {kinds[column]}" for column, kind in declared if kinds.get(column, kind) != kind]
    return "; ".join(filter(None, [missing and f"missing columns {missing}", wrong and f"columns of another type {wrong}"]))


def conform_columns(df: DataFrame, schema, name: str) -> DataFrame:
    have = dict(df.dtypes)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    wrong = [
        (f.name, have[f.name], f.dataType.simpleString())
        for f in schema.fields
        if have[f.name] != f.dataType.simpleString()
    ]
    if wrong:
        raise ValueError(f"{name}: columns of another type {wrong}")
    return df.select(*[F.col(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Deliveries:
    """The delivered record tables of all batches, as lazy DataFrames."""

    borrowers: DataFrame
    credits: DataFrame
    repayments: DataFrame

    def by_entity(self) -> dict[str, DataFrame]:
        return {"clients": self.borrowers, "loans": self.credits, "payments": self.repayments}


def read_part_folders(spark: SparkSession, root: str, arrays: bool = False) -> Deliveries:
    """Deliveries from the record files part_K/{clients,loans,payments}_K.json under `root`."""
    return Deliveries(
        *(
            read_record_files(spark, os.path.join(root, "part_*", f"{entity}_*.json"), RAW_SCHEMAS[table], arrays)
            for entity, table in ENTITY_FILES.items()
        )
    )


def read_deliveries(spark: SparkSession, data_dir: str, every_file: bool = False) -> Deliveries:
    """The delivered tables; with `every_file`, each of their files is checked for the declared columns."""
    if every_file:
        for name in ENTITY_FILES.values():
            check_every_file(spark, data_dir, name)
    return Deliveries(
        borrowers=read_table(spark, data_dir, "borrowers"),
        credits=read_table(spark, data_dir, "credits"),
        repayments=read_table(spark, data_dir, "repayments"),
    )


def read_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "notices")
