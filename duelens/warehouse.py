"""The layered warehouse: staging, core and mart tables loaded batch by batch.

Layout under one root folder (Parquet).  Each layer is a database of the
catalog, and its tables have names there:

    staging/clients   snapshot per batch (partition `batch`), upsert on passport, with lineage
    staging/loans     insert-if-absent on (client_id, loan_name), with lineage and id
    staging/payments  insert-if-absent on the instalment key, with lineage and id
    core/clients      snapshot per batch, upsert on client_id (type-1 dimension)
    core/loans        first accepted record per loan, id
    core/payments     first accepted record per instalment, id and overdue `status`
    mart/data_mart    payment grain, partitioned by due year then batch
    quarantine        refused records with their reason, partition `batch`
    repairs           labels mended before a load, if asked for, partition `batch`
    load_log          file names of completely loaded batches, written last

Staging and core tables are bucketed by the key that loads look rows up by, so
a batch is brought to the table and the table itself is never shuffled.

A batch is refused, with nothing written, unless it is the next in order and
all three of its entity files are present.  All of the batch is validated
and its new rows planned before the first write.  Every write overwrites this
batch's own partition with rows that depend only on the batch and on earlier
ones, so a load stopped after any write can be run again and ends alike.
Parquet has no multi-table transactions; the load log written last is the
commit point.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from duelens.functions.columns import batch_number, flag_overdue
from duelens.operators.acceptance import LOAN_KEY, PAYMENT_KEY, batch_files, distinct_records
from duelens.operators.checks import record_key
from duelens.operators.keys import assign_surrogate_key
from duelens.operators.repair import REPAIR_SCHEMA, label_repairs, repair_labels
from duelens.operators.validation import narrowed, record_reason
from duelens.schemas import (
    BORROWER_COLUMNS,
    CREDIT_COLUMNS,
    ENTITY_FILES,
    MART_COLUMNS,
    NARROWED,
    RAW_SCHEMAS,
    REPAYMENT_COLUMNS,
    REPORT_VIEW,
)
from duelens.session import checkpoint_root, path_has_data, qualified, setting
from duelens.sources.tables import Deliveries

TABLES = (
    ("staging", "clients"),
    ("staging", "loans"),
    ("staging", "payments"),
    ("core", "clients"),
    ("core", "loans"),
    ("core", "payments"),
    ("mart", "data_mart"),
)

# Key that each table is bucketed by: the one that loads look its rows up by.  Payments lie with their loan, so a batch
# that is dealt by loan once meets its known payments and its loans in the same tasks.
BUCKET_KEYS = {
    ("staging", "clients"): ["passport"],
    ("staging", "loans"): LOAN_KEY,
    ("staging", "payments"): LOAN_KEY,
    ("core", "clients"): ["client_id"],
    ("core", "loans"): LOAN_KEY,
    ("core", "payments"): LOAN_KEY,
}
KEYS = {"loans": LOAN_KEY, "payments": PAYMENT_KEY}
MART_PARTITIONS = ["due_year", "batch"]
# Rows that a bucket gets when the tables are created.  Files with more records than that are dealt into buckets first.
ROWS_PER_BUCKET = 1_000_000

QUARANTINE_SCHEMA = (
    "table_name string, file_name string, client_id bigint, record_key string, reason string, copies bigint, batch int"
)


def table_schema(layer: str, table: str) -> str:
    """Columns and types of a warehouse table."""
    types = {f.name: f.dataType.simpleString() for schema in RAW_SCHEMAS.values() for f in schema.fields}
    types |= {name: kind for kinds in NARROWED.values() for name, kind in kinds.items()}
    types |= {"id": "bigint", "status": "boolean", "load_ts": "timestamp_ntz", "due_year": "int", "batch": "int"}
    columns = {
        "clients": BORROWER_COLUMNS,
        "loans": ("id", *CREDIT_COLUMNS),
        "payments": ("id", *REPAYMENT_COLUMNS),
        "data_mart": (*MART_COLUMNS, "due_year"),
    }[table]
    if layer == "staging":
        columns = (*columns, "file_name", "load_ts")
    elif table == "payments":
        columns = (*columns, "status")
    return ", ".join(f"{name} {types[name]}" for name in (*columns, "batch"))


class LoadRefused(RuntimeError):
    """A batch that is out of order or incomplete; nothing was written."""


@dataclass(frozen=True)
class BatchSummary:
    batch: int
    entity: str
    records_read: int
    records_rejected: int
    rows_added: int


SUMMARY_SCHEMA = "batch int, entity string, records_read bigint, records_rejected bigint, rows_added bigint"

# SQL of the published monthly report over the mart table; it reads the
# table at query time, so it reflects every load without being republished.
REPORT_VIEW_SQL = """
SELECT period,
       year(period) AS year,
       month(period) AS month,
       loan_amount_bucket,
       count(*) AS total_loans,
       CAST(sum(overdue) AS BIGINT) AS total_overdue_loans,
       CAST(CAST(CASE WHEN count(*) > 0
                      THEN (sum(overdue) * 20000 + count(*)) div (2 * count(*)) END AS DECIMAL(20,0)) / 100
            AS DECIMAL(5,2)) AS pct_overdue_loans,
       CAST(sum(issued) AS BIGINT) AS sum_issued_loans,
       CAST(coalesce(sum(paid_on_overdue), 0) AS BIGINT) AS sum_overdue_payments
FROM (
    SELECT client_id, loan_name,
           trunc(to_date(payment_date), 'MM') AS period,
           CASE WHEN loan_amount < 50000 THEN 'До 50 000'
                WHEN loan_amount < 100000 THEN 'До 100 000'
                WHEN loan_amount < 500000 THEN 'До 500 000'
                ELSE 'От 500 000' END AS loan_amount_bucket,
           max(CAST(status AS INT)) AS overdue,
           sum(loan_amount) AS issued,
           sum(CASE WHEN status THEN paid_fact_amount END) AS paid_on_overdue
    FROM {mart}
    GROUP BY 1, 2, 3, 4
) loan_months
GROUP BY period, loan_amount_bucket
ORDER BY period, loan_amount_bucket
"""


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Warehouse:
    """A warehouse rooted at `root` (a shared folder).

    The layers' databases are called staging, core and mart.  Where these names
    already belong to a warehouse with another root, a short code of this root
    is added to them; `databases` gives other names.

    With `mend_labels`, borrower records are loaded with the category labels
    that they clearly mean, and each change is recorded.
    """

    def __init__(self, spark: SparkSession, root: str, databases: dict[str, str] | None = None, mend_labels: bool = False):
        self.spark = spark
        self.root = root
        checkpoint_root(spark)
        self._databases = databases
        self._mend_labels = mend_labels
        self._open = False
        self._bucket_count: int | None = None

    # ------------------------------------------------------------------ storage

    @property
    def databases(self) -> dict[str, str]:
        """The layers' database names, settled when they are first needed."""
        if self._databases is None:
            taken = self._location("staging.clients")
            own = taken is None or taken == qualified(self.spark, self.path("staging", "clients"))
            code = "" if own else "_" + hashlib.md5(qualified(self.spark, self.root).encode()).hexdigest()[:8]
            self._databases = {layer: layer + code for layer in ("staging", "core", "mart")}
        return self._databases

    def path(self, layer: str, table: str | None = None) -> str:
        return os.path.join(self.root, layer, table) if table else os.path.join(self.root, layer)

    def name(self, layer: str, table: str) -> str:
        """The table's name in the catalog."""
        return f"{self.databases[layer]}.{table}"

    def _location(self, name: str) -> str | None:
        """Where the data of a catalog table lies; None if there is no such table."""
        if not self.spark.catalog.tableExists(name):
            return None
        row = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first()
        return row and qualified(self.spark, row[1])

    def init_warehouse(self, records: int = 0) -> None:
        """Create the layers' databases and their seven tables where they are missing; change nothing that exists.

        New tables get as many buckets as the session has shuffle partitions,
        and more if a table will hold so many `records` that tasks would have
        to spill; the number is kept with the data, as later sessions must use
        the same.
        """
        if self._open:
            return
        buckets = self._buckets(records)
        for db in self.databases.values():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        for layer, table in TABLES:
            name, location = self.name(layer, table), self.path(layer, table)
            found = self._location(name)
            if found == qualified(self.spark, location):
                continue
            if found:
                raise ValueError(f"{name} belongs to another warehouse, at {found}")
            key = BUCKET_KEYS.get((layer, table))
            partitions = ["batch"] if key else MART_PARTITIONS
            clustered = f"CLUSTERED BY ({', '.join(key)}) INTO {buckets} BUCKETS" if key else ""
            self.spark.sql(
                f"CREATE TABLE {name} ({table_schema(layer, table)}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
                f"PARTITIONED BY ({', '.join(partitions)}) {clustered} LOCATION '{location}'"
            )
            if path_has_data(self.spark, location):
                self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        self._open = True

    def _buckets(self, records: int = 0) -> int:
        """Buckets of this warehouse's tables, written down when they are first created."""
        if self._bucket_count is None:
            path = self.path("table_buckets")
            if not path_has_data(self.spark, path):
                width = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-records // ROWS_PER_BUCKET))
                self.spark.createDataFrame([(width,)], "buckets int").write.mode("overwrite").parquet(path)
            self._bucket_count = self.spark.read.parquet(path).first()[0]
        return self._bucket_count

    def _read(self, path: str, schema: str | None = None) -> DataFrame | None:
        """One of the files beside the tables; None before it is first written.  Files that may hold no row need a schema."""
        p = self.path(path)
        if not path_has_data(self.spark, p):
            return None
        reader = self.spark.read.option("basePath", p)
        return (reader.schema(schema) if schema else reader).parquet(p)

    def table(self, layer: str, table: str) -> DataFrame:
        """Current contents of a warehouse table (snapshots: the latest batch); no rows before the first load."""
        self.init_warehouse()
        df = self.spark.table(self.name(layer, table))
        if table == "clients":
            return df.filter(F.col("batch") == (df.agg(F.max("batch")).first()[0] or 0))
        return df

    def _before(self, layer: str, table: str, batch: int) -> DataFrame:
        """What the table held before this batch: earlier batches' rows or, for clients, the snapshot of the last one."""
        df = self.spark.table(self.name(layer, table))
        return df.filter(F.col("batch") == batch - 1 if table == "clients" else F.col("batch") < batch)

    def _write_files(self, df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.path(path))

    def _write_table(self, df: DataFrame, layer: str, table: str) -> None:
        """Replace the partitions that `df` has rows of."""
        name = self.name(layer, table)
        df.select(*self.spark.table(name).columns).write.insertInto(name, overwrite=True)

    def _in_buckets(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Rows dealt like the table's buckets, so that each bucket gets one file."""
        return df.repartition(self._buckets(), *BUCKET_KEYS[layer, table])

    # ------------------------------------------------------------------ load log

    def load_log(self) -> DataFrame | None:
        return self._read("load_log")

    def last_loaded_batch(self) -> int | None:
        log = self.load_log()
        if log is None:
            return None
        return last_loaded_batch(log.select("file_name")).first()[0]

    # ------------------------------------------------------------------ publishing

    def publish_report(self) -> DataFrame:
        """Publish the report as a view in the mart database.  It is SQL over
        the mart table, so it follows each load without being published again."""
        self.init_warehouse()
        view = self.name("mart", REPORT_VIEW)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS " + REPORT_VIEW_SQL.format(mart=self.name("mart", "data_mart")))
        return self.spark.table(view)

    # ------------------------------------------------------------------ loading

    def load_batch(
        self,
        deliveries: Deliveries,
        batch: int,
        on_write: Callable[[str], None] | None = None,
        files: list[Row] | None = None,
    ) -> list[BatchSummary]:
        """Load one batch through staging, core and mart.

        `files` are the `delivered_files`, if they have been listed already.
        `on_write` is called with the table name after each write (progress
        reporting; raising from it stops the load there)."""
        # rows dealt by loan stay where they are when they are matched by loan and number
        with setting(self.spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
            return self._load_batch(deliveries, batch, on_write or (lambda _name: None), files or delivered_files(deliveries))

    def _load_batch(self, deliveries: Deliveries, batch: int, notify: Callable[[str], None], files: list[Row]) -> list[BatchSummary]:
        last = self.last_loaded_batch()
        expected = 1 if last is None else last + 1
        if batch != expected:
            raise LoadRefused(f"batch {batch} refused: the next batch to load is {expected}")
        own = [f for f in files if f["batch"] == batch]
        names = {name: [f["file_name"] for f in own if f["entity"] == name] for name in deliveries.by_entity()}
        read = {name: sum(f["records"] for f in own if f["entity"] == name) for name in deliveries.by_entity()}
        # names, unlike batch numbers taken from them, are compared in the scan; what all records share isn't shuffled
        parts = {
            name: df.filter(F.col("file_name").isin(names[name])).withColumns(
                {"batch": F.lit(batch)} | ({"file_name": F.lit(names[name][0])} if len(names[name]) == 1 else {})
            )
            for name, df in deliveries.by_entity().items()
        }
        missing = [n for n, c in read.items() if c == 0]
        if missing:
            raise LoadRefused(f"batch {batch} refused: no {', '.join(missing)} file")
        self.init_warehouse(largest_batch(files))
        load_ts = F.lit(_now()).cast("timestamp_ntz")

        if self._mend_labels:
            self._write_files(label_repairs(parts["clients"]), "repairs")
            notify("repairs")
            parts["clients"] = repair_labels(parts["clients"])

        # ---------------------------------------------------------- plan clients
        core_prev, stage_prev = (self._before(layer, "clients", batch).drop("batch") for layer in ("core", "staging"))
        recs = distinct_records(parts["clients"], BORROWER_COLUMNS, names["clients"]).withColumn("rule", record_reason("borrowers"))
        valid = F.col("rule").isNull()
        recs = (
            recs.withColumn("_n", F.count(F.when(valid, F.lit(1))).over(Window.partitionBy("client_id")))
            .withColumn("_lo", F.min(F.when(valid, F.col("client_id"))).over(Window.partitionBy("passport")))
            .withColumn("_hi", F.max(F.when(valid, F.col("client_id"))).over(Window.partitionBy("passport")))
            .withColumn("clash", valid & ((F.col("_n") > 1) | (F.col("_lo") != F.col("_hi"))))
            .drop("_n", "_lo", "_hi")
            .join(stage_prev.select("passport", F.col("client_id").alias("_held_by")), "passport", "left")
            .join(core_prev.select("client_id", F.col("passport").alias("_held_passport")), "client_id", "left")
        )
        taken = (F.col("_held_passport") != F.col("passport")) | (F.col("_held_by") != F.col("client_id"))
        recs = recs.select(
            "batch", *BORROWER_COLUMNS, "file_name", "copies",
            F.coalesce(F.col("rule"), F.when(F.col("clash") | F.coalesce(taken, F.lit(False)), F.lit("conflict"))).alias("reason"),
            F.col("_held_passport").isNull().alias("first_seen"),
        ).checkpoint(eager=True)
        accepted = recs.filter(F.col("reason").isNull()).select(*narrowed("borrowers", BORROWER_COLUMNS), "file_name")
        # an accepted pair of client and passport stays the only one of either, so both merges keep their keys unique
        core_new = core_prev.join(accepted.select("client_id"), "client_id", "left_anti").unionByName(
            self._in_buckets(accepted.drop("file_name"), "core", "clients")
        )
        stage_new = stage_prev.join(accepted.select("passport"), "passport", "left_anti").unionByName(
            self._in_buckets(accepted.withColumn("load_ts", load_ts), "staging", "clients")
        )

        # ---------------------------------------------------------- plan loans
        core_loans = self._before("core", "loans", batch)
        last_ids = {table: self._before("core", table, batch).agg(F.max("id")).first()[0] or 0 for table in KEYS}
        many = {table: read[table] > ROWS_PER_BUCKET for table in KEYS}
        crecs = self._judged(
            distinct_records(self._unknown(parts["loans"], "loans", batch, many["loans"]), CREDIT_COLUMNS, names["loans"])
            .join(core_prev.select("client_id", F.lit(True).alias("_held")), "client_id", "left")
            .join(accepted.select("client_id", F.lit(True).alias("_accepted")), "client_id", "left")
            .withColumn("reason", F.coalesce(record_reason("credits"), F.when(F.coalesce("_held", "_accepted").isNull(), F.lit("orphan")))),
            "loans", CREDIT_COLUMNS,
        )
        accepted_loans = crecs.filter("first").select("batch", *narrowed("credits", CREDIT_COLUMNS), "file_name")

        # ---------------------------------------------------------- plan payments
        # the number in the table's type: compared with another type, the table would be converted and shuffled for each batch
        numbered = parts["payments"].withColumn("_payment_number", F.col("payment_number").try_cast(NARROWED["repayments"]["payment_number"]))
        terms = core_loans.select(*LOAN_KEY, "paid_amount").unionByName(accepted_loans.select(*LOAN_KEY, "paid_amount"))
        rrecs = self._judged(
            distinct_records(
                self._unknown(numbered, "payments", batch, many["payments"]),
                (*REPAYMENT_COLUMNS, "_payment_number"), names["payments"],
            )
            .join(terms.hint("shuffle_hash") if many["payments"] else terms, LOAN_KEY, "left")
            .withColumn("reason", F.coalesce(record_reason("repayments"), F.when(F.col("paid_amount").isNull(), F.lit("orphan"))))
            .withColumn("status", flag_overdue()),
            "payments", REPAYMENT_COLUMNS, in_buckets=many["payments"],
        )
        accepted_pays = rrecs.filter("first").select("batch", *narrowed("repayments", REPAYMENT_COLUMNS), "status", "file_name")

        refused = {
            ("borrowers", "clients"): recs.filter(F.col("reason").isNotNull()),
            ("credits", "loans"): crecs.filter(F.col("reason").isNotNull()),
            ("repayments", "payments"): rrecs.filter(F.col("reason").isNotNull()),
        }
        quarantine = _union_all(
            [
                rows.select(
                    F.lit(source).alias("table_name"), "batch", "file_name", "client_id",
                    record_key(source).alias("record_key"), "reason", "copies",
                )
                for (source, _), rows in refused.items()
            ]
        )

        # ---------------------------------------------------------- writes
        this_batch = F.lit(batch).alias("batch")
        self._write_files(quarantine, "quarantine")
        notify("quarantine")
        self._write_table(stage_new.select("*", this_batch), "staging", "clients")
        notify("staging.clients")
        self._write_table(core_new.select("*", this_batch), "core", "clients")
        notify("core.clients")
        for table, new in (("loans", accepted_loans), ("payments", accepted_pays)):
            rows = assign_surrogate_key(new, KEYS[table], start=last_ids[table] + 1, in_place=True)
            self._write_table(rows.withColumn("load_ts", load_ts), "staging", table)
            notify(f"staging.{table}")
            self._write_table(rows, "core", table)
            notify(f"core.{table}")
        self._write_table(self._mart_rows(accepted_pays, batch), "mart", "data_mart")
        notify("mart.data_mart")

        added = {"clients": F.col("reason").isNull() & F.col("first_seen"), "loans": F.col("first"), "payments": F.col("first")}
        tallies = [
            rows.select(F.lit(entity).alias("entity"), F.when(F.col("reason").isNotNull(), F.col("copies")).alias("refused"), added[entity].cast("long").alias("added"))
            for entity, rows in (("clients", recs), ("loans", crecs), ("payments", rrecs))
        ]
        totals = _union_all(tallies).groupBy("entity").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("refused", "added"))).collect()
        n = {entity: counts for entity, *counts in totals}
        summary = [BatchSummary(batch, e, read[e], *n.get(e, (0, 0))) for e in added]
        # every new payment has one mart row
        summary.append(BatchSummary(batch, "mart", 0, 0, summary[-1].rows_added))
        self._write_files(summary_frame(self.spark, summary), "load_summary")
        notify("load_summary")
        seen = self.spark.createDataFrame([(batch, f["file_name"]) for f in own], "batch int, file_name string")
        self._write_files(seen.withColumn("load_ts", load_ts), "load_log")
        notify("load_log")
        return summary

    def _unknown(self, records: DataFrame, table: str, batch: int, many: bool = False) -> DataFrame:
        """Records whose key the table doesn't have yet.  `_<column>` holds a key column in the table's type.

        The others change nothing and aren't refused either.  They are most of
        a cumulative delivery, so they go before anything else is done.  `many`
        records are dealt into the table's buckets, where everything else finds
        them, and nothing is sorted; fewer are left to Spark, which may
        broadcast the table's keys.
        """
        key = [f"_{c}" if f"_{c}" in records.columns else c for c in KEYS[table]]
        known = self._before("core", table, batch).select(*[F.col(c.removeprefix("_")).alias(c) for c in key])
        if many:
            records, known = self._in_buckets(records, "core", table), known.hint("shuffle_hash")
        return records.join(known, key, "left_anti")

    def _judged(self, records: DataFrame, table: str, columns: tuple, in_buckets: bool = False) -> DataFrame:
        """The records, written down in the table's buckets; `first` marks one valid record of each key."""
        key, valid = KEYS[table], F.col("reason").isNull()
        pick = Window.partitionBy(*key, valid).orderBy(*[c for c in columns if c not in key])
        rows = records.withColumn("first", valid & (F.row_number().over(pick) == 1))
        return (rows if in_buckets else self._in_buckets(rows, "core", table)).checkpoint(eager=True)

    def _mart_rows(self, new_pays: DataFrame, batch: int) -> DataFrame:
        """Mart rows of the new payments, with their loan and the borrower record in force for this batch."""
        loans = self.spark.table(self.name("core", "loans")).drop("batch", "id")
        clients = self.spark.table(self.name("core", "clients")).filter(F.col("batch") == batch).drop("batch", "address", "phone")
        # borrower attributes go onto the few loans with new payments first, so payments join on the
        # fine-grained loan key and a borrower with very many payments is no hot key
        paid_loans = new_pays.select(*LOAN_KEY).distinct().join(loans, LOAN_KEY).join(clients, "client_id")
        rows = new_pays.join(paid_loans, LOAN_KEY).select(*MART_COLUMNS, "batch", F.year("payment_date").alias("due_year"))
        # a task that has rows of every year writes a file for each
        return rows.hint("rebalance", "due_year")

    def load_all(
        self, deliveries: Deliveries, on_write: Callable[[str], None] | None = None, files: list[Row] | None = None
    ) -> list[BatchSummary]:
        """Load every pending complete batch in numeric order, resuming after
        the last loaded one and stopping at the first incomplete or missing one.
        `files` and `on_write` are those of `load_batch`."""
        files = files or delivered_files(deliveries)
        out: list[BatchSummary] = []
        nxt = (self.last_loaded_batch() or 0) + 1
        while len({f["entity"] for f in files if f["batch"] == nxt}) == len(deliveries.by_entity()):
            out.extend(self.load_batch(deliveries, nxt, on_write, files))
            nxt += 1
        return out

    def quarantine(self) -> DataFrame:
        """Every refused record written by the loads, with its reason."""
        df = self._read("quarantine", QUARANTINE_SCHEMA)
        return self.spark.createDataFrame([], QUARANTINE_SCHEMA) if df is None else df

    def repairs(self) -> DataFrame:
        """Every label mended by the loads: file, borrower, column, old and new value."""
        df = self._read("repairs", REPAIR_SCHEMA)
        return self.spark.createDataFrame([], REPAIR_SCHEMA) if df is None else df

    def core_tables(self) -> dict[str, DataFrame]:
        """The core tables with the snapshots that every batch left of the borrowers."""
        self.init_warehouse()
        return {table: self.spark.table(self.name(layer, table)) for layer, table in TABLES if layer == "core"}

    def load_summary(self) -> DataFrame:
        """Per batch and entity: records read, refused and rows added, as recorded by each load."""
        df = self._read("load_summary")
        if df is None:
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        return df.select("batch", "entity", "records_read", "records_rejected", "rows_added")

    def definition(self, layer: str, table: str) -> str:
        """The table's columns as `name type`, without those that only place a row in a partition."""
        self.init_warehouse()
        columns = self.spark.catalog.listColumns(self.name(layer, table))
        return ", ".join(f"{c.name} {c.dataType}" for c in columns if not c.isPartition)

    def row_counts(self) -> DataFrame:
        rows = []
        for layer, table in TABLES:
            rows.append((layer, table, self.table(layer, table).count()))
        return self.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def summary_frame(spark: SparkSession, rows: list[BatchSummary]) -> DataFrame:
    return spark.createDataFrame(
        [(r.batch, r.entity, r.records_read, r.records_rejected, r.rows_added) for r in rows], SUMMARY_SCHEMA
    )


def last_loaded_batch(file_names: DataFrame, column: str = "file_name") -> DataFrame:
    """Highest batch number among file names of the form clients_<digits>.json;
    one row, null when none matches."""
    n = batch_number(F.col(column), r"clients_(\d+)\.json")
    return file_names.agg(F.max(n).cast("int").alias("last_batch"))


def delivered_files(deliveries: Deliveries) -> list[Row]:
    """(entity, file_name, records, batch) of every batch file."""
    return _union_all(
        [batch_files(df).select(F.lit(entity).alias("entity"), "file_name", "records", "batch") for entity, df in deliveries.by_entity().items()]
    ).collect()


def complete_batches(files: list[Row]) -> list[int]:
    """Numbers of the batches that have all three of their entity files among the `delivered_files`."""
    entities: dict[int, set[str]] = {}
    for f in files:
        entities.setdefault(f["batch"], set()).add(f["entity"])
    return sorted(batch for batch, found in entities.items() if len(found) == len(ENTITY_FILES))


def largest_batch(files: list[Row]) -> int:
    """Payments in the largest of the `delivered_files` batches: about what the tables will hold, as deliveries are cumulative."""
    payments: Counter[int] = Counter()
    for f in files:
        if f["entity"] == "payments":
            payments[f["batch"]] += f["records"]
    return max(payments.values(), default=0)


def discover_batches(deliveries: Deliveries) -> DataFrame:
    """Delivered batch numbers in numeric order with the entity files each has."""
    def flags(df: DataFrame, name: str) -> DataFrame:
        return batch_files(df).select("batch").distinct().withColumn(name, F.lit(True))

    c = flags(deliveries.borrowers, "has_clients")
    lo = flags(deliveries.credits, "has_loans")
    p = flags(deliveries.repayments, "has_payments")
    joined = c.join(lo, "batch", "full").join(p, "batch", "full")
    out = joined.select(
        F.col("batch").cast("int").alias("batch"),
        F.coalesce("has_clients", F.lit(False)).alias("has_clients"),
        F.coalesce("has_loans", F.lit(False)).alias("has_loans"),
        F.coalesce("has_payments", F.lit(False)).alias("has_payments"),
    )
    return out.withColumn("complete", F.col("has_clients") & F.col("has_loans") & F.col("has_payments")).orderBy("batch")


__all__ = [
    "LoadRefused",
    "REPORT_VIEW_SQL",
    "Warehouse",
    "discover_batches",
    "last_loaded_batch",
    "summary_frame",
]
