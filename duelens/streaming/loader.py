"""Structured Streaming front ends.

Record files arrive in any order.  Each stream lands its micro-batches in a
landing area (one partition per epoch, overwritten on replay, so a restarted
query never lands a record twice).  Once all streams have taken in what has
arrived, the warehouse loads every batch that is complete and next in order.  The stream checkpoints hold
the progress through the input files; the warehouse load log holds the
progress through batches.  No watermark is used: a record that arrives years
after its due month is still loaded into that month.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from duelens.functions.columns import flag_overdue
from duelens.operators.acceptance import LOAN_KEY, PAYMENT_KEY, accept_borrowers, accept_credits, current_borrowers, with_batch
from duelens.operators.validation import record_reason
from duelens.plans.notices import late_and_short
from duelens.schemas import RAW_SCHEMAS
from duelens.session import path_has_data
from duelens.sources.tables import Deliveries, read_table
from duelens.warehouse import BatchSummary, Warehouse

NOTICE_STATE = "struct<notice_id: bigint, sent_ts: timestamp_ntz, delivered: boolean>"
ENTITY_TABLES = ("borrowers", "credits", "repayments")


def _landing_path(root: str, table: str) -> str:
    return os.path.join(root, "landing", table)


def landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Records landed so far for a table (empty with the declared schema if none)."""
    schema = RAW_SCHEMAS[table]
    path = _landing_path(root, table)
    if not path_has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def landed_deliveries(spark: SparkSession, root: str) -> Deliveries:
    return Deliveries(*(landed(spark, root, t) for t in ENTITY_TABLES))


def _land(df: DataFrame, root: str, table: str, epoch: int) -> None:
    (
        df.withColumn("epoch", F.lit(epoch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(_landing_path(root, table))
    )


def stream_table(spark: SparkSession, source_dir: str, table: str, root: str, schema: StructType | None = None) -> None:
    """Stream every new file of one delivered table, a single file or a folder
    of part files, into the landing area with an available-now trigger."""
    # a plain path must be a folder; a pattern may also match a single file
    path = os.path.join(source_dir, f"{table}.parque[t]")
    stream = spark.readStream.schema(schema or RAW_SCHEMAS[table]).parquet(path)
    _run_to_end(stream, lambda df, epoch: _land(df, root, table, epoch), os.path.join(root, "checkpoints", table), "append")


def _run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, mode: str) -> None:
    """Hand everything that has arrived to `handle`, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_load_batches(spark: SparkSession, source_dir: str, root: str, tables=ENTITY_TABLES) -> Warehouse:
    """Stream the delivered record tables from `source_dir` and load batches
    into the warehouse under `root` as they become complete, in batch order.
    Rerunning after a stop resumes from the stream checkpoints and the load
    log without loading any batch twice."""
    wh = Warehouse(spark, os.path.join(root, "warehouse"))
    for table in tables:
        stream_table(spark, source_dir, table, root)
    wh.load_all(landed_deliveries(spark, root))
    return wh


def stream_overdue_report(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Keep the published monthly report current while batches stream in:
    the report view reads the mart, which each completed batch extends."""
    return stream_load_batches(spark, source_dir, root).publish_report()


MANIFEST_SCHEMA = StructType([StructField("file_name", StringType()), StructField("records", LongType())])


def load_partial_deliveries(spark: SparkSession, inbox: str, root: str) -> list[BatchSummary]:
    """Take in what has arrived in `inbox` since the last run, and load every batch that is whole and next in order.

    The record tables there have a column `piece`, the name of the piece of the
    batch file that a record came in.  `manifests` says how many records each
    batch file has; it is whole once its pieces hold as many.  Pieces wait in
    the landing area however many runs it takes.  A piece arrives in one run;
    when it comes again in a later one, it is ignored.
    """
    pieces = {table: StructType([*RAW_SCHEMAS[table].fields, StructField("piece", StringType())]) for table in ENTITY_TABLES}
    for table, schema in {"manifests": MANIFEST_SCHEMA, **pieces}.items():
        stream_table(spark, inbox, table, root, schema)
    expected = _landed_rows(spark, root, "manifests", MANIFEST_SCHEMA).groupBy("file_name").agg(F.max("records").alias("records"))

    def whole_pieces(table: str) -> DataFrame:
        """The pieces of the files that are whole, each with the stream epoch that counts: a few rows, worked out once."""
        rows = _landed_rows(spark, root, table, pieces[table]).where("piece IS NOT NULL")
        counts = rows.groupBy("file_name", "piece", "epoch").agg(F.count(F.lit(1)).alias("n"))
        first = counts.groupBy("file_name", "piece").agg(F.min(F.struct("epoch", "n")).alias("first")).select("file_name", "piece", "first.*")
        whole = first.groupBy("file_name").agg(F.sum("n").alias("n")).join(expected, "file_name").where("n = records")
        return first.join(whole.select("file_name"), "file_name").select("file_name", "piece", "epoch").checkpoint()

    def records(table: str) -> DataFrame:
        rows = _landed_rows(spark, root, table, pieces[table])
        return rows.join(F.broadcast(whole_pieces(table)), ["file_name", "piece", "epoch"], "left_semi").select(*RAW_SCHEMAS[table].names)

    return Warehouse(spark, os.path.join(root, "warehouse")).load_all(Deliveries(*map(records, ENTITY_TABLES)))


def _landed_rows(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """Everything landed for a table, with the `epoch` of its stream in which it came."""
    schema = StructType([*schema.fields, StructField("epoch", LongType())])
    path = _landing_path(root, table)
    return spark.read.schema(schema).parquet(path) if path_has_data(spark, path) else spark.createDataFrame([], schema)


def stream_notification_candidates(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Maintain the open reminder list while payments and notices stream in.

    Borrowers and loans are read as they are.  Payments and notices are one
    stream, summed up per payment: its first accepted record, the notices about
    it, and whether one was delivered.  A run updates only payments that it
    brings news of, and writes down their new state; a delivered notice may
    arrive before or after its payment.
    """
    borrowers = accept_borrowers(read_table(spark, source_dir, "borrowers"))
    loans = accept_credits(read_table(spark, source_dir, "credits"), borrowers.pairs).kept.checkpoint()
    records, notices = (
        spark.readStream.schema(RAW_SCHEMAS[table]).parquet(os.path.join(source_dir, f"{table}.parque[t]")) for table in ("repayments", "notices")
    )
    terms = loans.select(*LOAN_KEY, F.col("batch").alias("loan_since"), "paid_amount")
    values = ("payment_date", "payment_fact_date", "paid_fact_amount", "paid_amount")
    accepted = (
        with_batch(records)
        .join(terms, LOAN_KEY)
        .where(record_reason("repayments").isNull() & (F.col("batch") >= F.col("loan_since")))
        .select(*PAYMENT_KEY, F.struct("batch", *values).alias("payment"))
    )
    notice = F.struct("notice_id", "sent_ts", (F.col("outcome") == "delivered").alias("delivered")).alias("notice")
    news = accepted.withColumn("notice", F.lit(None).cast(NOTICE_STATE)).unionByName(
        notices.select(*PAYMENT_KEY, F.lit(None).cast(accepted.schema["payment"].dataType).alias("payment"), notice)
    )
    state = news.groupBy(*PAYMENT_KEY).agg(
        F.min("payment").alias("payment"),
        F.collect_set("notice.notice_id").alias("notices"),
        F.max("notice.sent_ts").alias("last_attempt"),
        F.max("notice.delivered").alias("delivered"),
    )
    _run_to_end(state, lambda df, epoch: _land(df, root, "payment_states", epoch), os.path.join(root, "checkpoints", "payment_states"), "update")

    landed_states = _landed_rows(spark, root, "payment_states", state.schema)
    newest = landed_states.groupBy(*PAYMENT_KEY).agg(F.max_by(F.struct("payment", "notices", "last_attempt", "delivered"), "epoch").alias("s"))
    open_ = newest.select(*PAYMENT_KEY, "s.payment.*", "s.notices", "s.last_attempt", "s.delivered").where(
        flag_overdue() & ~F.coalesce("delivered", F.lit(False))
    )
    people = loans.select(*LOAN_KEY).join(current_borrowers(borrowers.history).select("client_id", "fio", "phone"), "client_id")
    return open_.join(people, LOAN_KEY, "left").select(
        "client_id", "loan_name", F.col("payment_number").cast("smallint").alias("payment_number"), "fio", "phone",
        *late_and_short(), F.size("notices").cast("long").alias("attempts"), "last_attempt",
    )
