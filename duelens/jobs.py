"""Runnable jobs: each takes a Spark session and the folder holding the
delivered tables (borrowers, credits, repayments, notices as Parquet) and
returns the job's result as a DataFrame.  Parameters default to the values a
dashboard or daily run uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelens.operators.acceptance import Portfolio, load_portfolio
from duelens.plans import report as rpt
from duelens.sources.tables import read_deliveries


def portfolio(spark: SparkSession, data_dir: str) -> Portfolio:
    """Every delivered batch accepted in order (lazy, apart from the rival-pair fold)."""
    return load_portfolio(read_deliveries(spark, data_dir))


def mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio(spark, data_dir).mart()


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows without borrower attributes (see Portfolio.facts)."""
    return portfolio(spark, data_dir).facts()


# ----------------------------------------------------------------- warehouse tables


def current_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current borrower dimension computed as a plan (no warehouse writes)."""
    return portfolio(spark, data_dir).core_borrowers()


def core_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current borrower dimension: one row per accepted borrower, as written
    to the warehouse's core layer after loading every batch in order."""
    from duelens.schemas import BORROWER_COLUMNS

    wh = loaded_warehouse(spark, data_dir)
    return wh.table("core", "clients").select(*BORROWER_COLUMNS)


def core_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans: first accepted record per (client_id, loan_name), with surrogate
    ids, as written to the core layer."""
    from duelens.schemas import CREDIT_COLUMNS

    wh = loaded_warehouse(spark, data_dir)
    return wh.table("core", "loans").select("id", *CREDIT_COLUMNS)


def core_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments: first accepted record per instalment, flagged when late or
    short, as written to the core layer."""
    from duelens.schemas import REPAYMENT_COLUMNS

    wh = loaded_warehouse(spark, data_dir)
    return wh.table("core", "payments").select("id", *REPAYMENT_COLUMNS, "status")


def append_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment-grain mart with borrower attributes frozen at load time, as
    appended batch by batch to the mart table (partitioned by due year)."""
    from duelens.schemas import MART_COLUMNS

    wh = loaded_warehouse(spark, data_dir)
    return wh.table("mart", "data_mart").select(*MART_COLUMNS)


# ----------------------------------------------------------------- monthly report


def overdue_by_month_and_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: overdue share of loans per due month and loan-size bucket."""
    return rpt.overdue_by_month_and_amount(facts(spark, data_dir))


def overdue_loan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return rpt.overdue_loan_months(facts(spark, data_dir))


def monthly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return rpt.monthly_active(facts(spark, data_dir))


def monthly_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rpt.monthly_overdue(facts(spark, data_dir))


def rows_in_overdue_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return rpt.rows_in_overdue_months(facts(spark, data_dir))


def overdue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return rpt.overdue_trend(rpt.overdue_by_month_and_amount(facts(spark, data_dir)))


def report_for_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report narrowed to the two middle buckets, as a dashboard filter would."""
    return rpt.report_for_buckets(
        rpt.overdue_by_month_and_amount(facts(spark, data_dir)), ["До 100 000", "До 500 000"]
    )


def vintage_overdue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of loans flagged by month on book, per start-quarter cohort."""
    return rpt.vintage_overdue_curve(facts(spark, data_dir))


# ----------------------------------------------------------------- dashboard


def _dash():
    from duelens.plans import dashboard

    return dashboard


def kpi_overdue_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().kpi_overdue_amount(facts(spark, data_dir))


def kpi_loan_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().kpi_loan_amount(facts(spark, data_dir))


def kpi_loan_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().kpi_loan_count(facts(spark, data_dir))


def kpi_overdue_loan_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().kpi_overdue_loan_count(facts(spark, data_dir))


def debtor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = portfolio(spark, data_dir)
    return _dash().debtor_summary(p.facts(), p.core_borrowers())


def top_debtors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().top_debtors(facts(spark, data_dir), 100)


def overdue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().overdue_by_segment(mart(spark, data_dir), 2023)


def payment_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().payment_delay_distribution(facts(spark, data_dir))


def approx_monthly_loan_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().approx_monthly_loan_count(facts(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().approx_delay_quantiles(facts(spark, data_dir))


def overdue_rate_by_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().overdue_rate_by_trait(mart(spark, data_dir))


# ----------------------------------------------------------------- credit


def _credit():
    from duelens.plans import credit

    return credit


def client_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return _credit().client_age(current_borrowers(spark, data_dir))


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return _credit().age_band(current_borrowers(spark, data_dir))


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _credit().risk_score(current_borrowers(spark, data_dir))


def high_risk_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _credit().high_risk_clients(current_borrowers(spark, data_dir))


def loan_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _credit().loan_terms(portfolio(spark, data_dir).loans.kept)


def payment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return _credit().payment_schedule(portfolio(spark, data_dir).loans.kept)


def missing_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    p = portfolio(spark, data_dir)
    return _credit().missing_instalments(p.loans.kept, p.payments.kept)


def overdue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    p = portfolio(spark, data_dir)
    return _credit().overdue_as_of(p.loans.kept, p.payments.kept)


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = portfolio(spark, data_dir)
    return _credit().delinquency_roll_rates(p.loans.kept, p.payments.kept)


def loan_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    p = portfolio(spark, data_dir)
    return _credit().loan_reconciliation(p.loans.kept, p.payments.kept)


def overdue_by_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    p = portfolio(spark, data_dir)
    return _credit().overdue_by_risk_band(p.facts(), p.core_borrowers())


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each payment covered when money goes to the oldest open instalment first."""
    from duelens.plans.ledger import payment_allocation as run

    return run(portfolio(spark, data_dir).payments.kept)


def portfolio_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the loan book and its arrears moved from month to month."""
    from duelens.plans.ledger import portfolio_rollforward as run

    p = portfolio(spark, data_dir)
    return run(p.loans.kept, p.payments.kept)


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of the monthly report that each batch load added or changed."""
    from duelens.plans.ledger import report_revisions as run

    return run(facts(spark, data_dir))


def restate_with_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published monthly report next to one that takes in later corrections."""
    from duelens.plans.ledger import latest_facts, restated_report

    p = portfolio(spark, data_dir)
    corrected = latest_facts(p.loans.records, p.payments.records)
    return restated_report(rpt.overdue_by_month_and_amount(p.facts()), rpt.overdue_by_month_and_amount(corrected))


# ----------------------------------------------------------------- notices


def notification_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    from duelens.plans.notices import notification_candidates as run
    from duelens.sources.tables import read_notices

    p = portfolio(spark, data_dir)
    return run(p.payments.kept, read_notices(spark, data_dir), p.core_borrowers(), p.loans.kept)


def notice_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    from duelens.plans.notices import notice_effectiveness as run
    from duelens.sources.tables import read_notices

    p = portfolio(spark, data_dir)
    return run(read_notices(spark, data_dir), p.payments.kept)


def notice_response(spark: SparkSession, data_dir: str) -> DataFrame:
    from duelens.plans.notices import notice_response as run
    from duelens.sources.tables import read_notices

    p = portfolio(spark, data_dir)
    return run(read_notices(spark, data_dir), p.payments.kept)


# ----------------------------------------------------------------- data quality


def _checks():
    from duelens.operators import checks

    return checks


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    d = read_deliveries(spark, data_dir)
    return {"borrowers": d.borrowers, "credits": d.credits, "repayments": d.repayments}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks().check_not_null(_raw(spark, data_dir))


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks().check_domain(read_deliveries(spark, data_dir).borrowers)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks().check_unique(_raw(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    d = read_deliveries(spark, data_dir)
    return _checks().check_foreign_key(d.borrowers, d.credits, d.repayments)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks().conform_schema(_raw(spark, data_dir))


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused records with the first reason that applies, as written to the
    warehouse's quarantine table while loading every batch."""
    wh = loaded_warehouse(spark, data_dir)
    return _checks().first_reasons(wh.quarantine())


def duplicate_passports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks().duplicate_passports(read_deliveries(spark, data_dir).borrowers)


def batch_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = portfolio(spark, data_dir)
    d = p.deliveries
    tables = {"borrowers": d.borrowers, "credits": d.credits, "repayments": d.repayments}
    return _checks().batch_quality_summary(tables, p.borrowers, p.loans, p.payments)


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    d = read_deliveries(spark, data_dir)
    from duelens.operators.acceptance import load_portfolio

    p = load_portfolio(d)
    return _checks().ignored_corrections(d.credits, d.repayments, p.loans, p.payments)


def borrower_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks().borrower_changes(portfolio(spark, data_dir).borrowers.history)


def mart_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    p = portfolio(spark, data_dir)
    return _checks().mart_drift(p.facts(), p.loans.kept, p.borrowers.history, p.core_borrowers(), p.last_batch)


# ----------------------------------------------------------------- warehouse loads


def _warehouse(spark: SparkSession, **options):
    """A new warehouse; its first load creates the tables, sized for what was delivered."""
    from duelens.session import scratch_path
    from duelens.warehouse import Warehouse

    return Warehouse(spark, scratch_path(spark, "warehouse"), **options)


_LOADED: dict = {}


def loaded_warehouse(spark: SparkSession, data_dir: str):
    """A warehouse in the shared scratch folder with every batch loaded; one
    per session and data folder.  Each call loads only batches that have
    arrived since the last, so several reports reuse one load."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _LOADED:
        _LOADED[key] = _warehouse(spark)
    _LOADED[key].load_all(read_deliveries(spark, data_dir, every_file=True))
    return _LOADED[key]


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new warehouse's tables, load every batch, create them again, and list each with its rows after both."""
    from duelens.warehouse import delivered_files, largest_batch

    d = read_deliveries(spark, data_dir, every_file=True)
    wh = _warehouse(spark)
    files = delivered_files(d)
    wh.init_warehouse(largest_batch(files))
    created = wh.row_counts().withColumnRenamed("row_count", "rows_created").collect()
    wh.load_all(d, files=files)
    again = type(wh)(spark, wh.root, wh.databases)
    again.init_warehouse()
    kept = {(r["layer"], r["table_name"]): r["row_count"] for r in again.row_counts().collect()}
    rows = [(r["layer"], r["table_name"], again.definition(r["layer"], r["table_name"]), r["rows_created"], kept[r["layer"], r["table_name"]]) for r in created]
    return spark.createDataFrame(rows, "layer string, table_name string, definition string, rows_created bigint, rows_kept bigint")


def load_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches one at a time (1, 2, ... the last complete one) and report
    records read, rejected and rows added per batch and entity."""
    from duelens.warehouse import delivered_files, discover_batches, summary_frame

    d = read_deliveries(spark, data_dir, every_file=True)
    wh, files = _warehouse(spark), delivered_files(d)
    rows = []
    for r in discover_batches(d).collect():
        if not r["complete"]:
            break
        rows.extend(wh.load_batch(d, r["batch"], files=files))
    return summary_frame(spark, rows)


def load_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every pending batch in order into a new warehouse."""
    from duelens.warehouse import summary_frame

    return summary_frame(spark, _warehouse(spark).load_all(read_deliveries(spark, data_dir, every_file=True)))


def load_part_folders(spark: SparkSession, root: str, arrays: bool = False) -> DataFrame:
    """Load the record files part_K/{clients,loans,payments}_K.json under
    `root` into a new warehouse, batch by batch, and return its mart.  Files
    hold one record to a line or, with `arrays`, one JSON array."""
    from duelens.schemas import MART_COLUMNS
    from duelens.sources.tables import read_part_folders

    wh = _warehouse(spark)
    wh.load_all(read_part_folders(spark, root, arrays))
    return wh.table("mart", "data_mart").select(*MART_COLUMNS)


def repair_refused_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch as delivered and with mended category labels, and
    compare what each borrower with a mended record brings to the warehouse."""
    from duelens.operators.repair import repair_effects

    before = loaded_warehouse(spark, data_dir)
    after = _warehouse(spark, mend_labels=True)
    after.load_all(read_deliveries(spark, data_dir, every_file=True))
    return repair_effects(after.repairs(), before.core_tables(), after.core_tables())


def assign_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id each accepted payment got when its batch was loaded."""
    wh = loaded_warehouse(spark, data_dir)
    return wh.table("core", "payments").select("client_id", "loan_name", "payment_number", F.col("batch").cast("int"), "id")


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a full load right after the core loan write of the middle batch,
    run it again, and report the row count of each warehouse table."""
    from duelens.warehouse import complete_batches, delivered_files

    d = read_deliveries(spark, data_dir, every_file=True)
    wh, files = _warehouse(spark), delivered_files(d)
    batches = complete_batches(files)
    stop_batch = batches[len(batches) // 2] if batches else None
    state = {"batch": batches[0] if batches else None}

    class Stop(Exception):
        pass

    def on_write(table: str) -> None:
        if table == "load_log":
            state["batch"] += 1
        elif table == "core.loans" and state["batch"] == stop_batch:
            raise Stop()

    try:
        wh.load_all(d, on_write, files)
    except Stop:
        pass
    wh.load_all(d, files=files)
    return wh.row_counts()


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch, publish the report view next to the mart, read it back by name."""
    from duelens.schemas import REPORT_VIEW

    wh = loaded_warehouse(spark, data_dir)
    wh.publish_report()
    return spark.table(f"{wh.databases['mart']}.{REPORT_VIEW}")


def stage_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir)
    return wh.table("staging", "clients").drop("batch")


def stage_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    from duelens.schemas import CREDIT_COLUMNS

    wh = loaded_warehouse(spark, data_dir)
    return wh.table("staging", "loans").select("id", *CREDIT_COLUMNS, "file_name", "load_ts")


def stage_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    from duelens.schemas import REPAYMENT_COLUMNS

    wh = loaded_warehouse(spark, data_dir)
    return wh.table("staging", "payments").select("id", *REPAYMENT_COLUMNS, "file_name", "load_ts")


def discover_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    from duelens.warehouse import discover_batches as run

    return run(read_deliveries(spark, data_dir))


def last_loaded_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest loaded batch, taking every delivered borrower file name as loaded."""
    from duelens.warehouse import last_loaded_batch as run

    return run(read_deliveries(spark, data_dir).borrowers.select("file_name"))


def read_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of batch 1 with lineage."""
    from duelens.sources.batches import read_batch_files as run

    return run(read_deliveries(spark, data_dir, every_file=True), 1)


# ----------------------------------------------------------------- parts and exports


def earliest_loans(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The first k loans by start date: the slice the first part is cut from."""
    from duelens.operators.split import earliest_loans as run

    return run(portfolio(spark, data_dir).loans.kept, k)


def split_into_batches(spark: SparkSession, data_dir: str, parts: int = 5) -> DataFrame:
    """Cut the accepted portfolio into cumulative parts, write them as record
    files part_i/{clients,loans,payments}_i.json, and list what each written
    part holds (read back from the files)."""
    from duelens.operators.split import split_into_batches as cut
    from duelens.operators.split import write_parts
    from duelens.schemas import BORROWERS_RAW, CREDITS_RAW, REPAYMENTS_RAW
    from duelens.session import scratch_path
    from duelens.sources.json_records import read_json_records

    p = portfolio(spark, data_dir)
    frames = cut(p.core_borrowers(), p.loans.kept.drop("batch", "file_name"), p.payments.kept.select(
        "client_id", "loan_name", "payment_number", "payment_date", "payment_fact_date", "paid_fact_amount"), parts)
    root = scratch_path(spark, "parts")
    write_parts(frames, root, parts)
    keys = {
        "clients": F.col("passport"),
        "loans": F.col("loan_name"),
        "payments": F.concat_ws("#", F.col("loan_name"), F.col("payment_number").cast("string")),
    }
    schemas = {"clients": BORROWERS_RAW, "loans": CREDITS_RAW, "payments": REPAYMENTS_RAW}
    out = None
    for entity, key in keys.items():
        schema = schemas[entity]
        from pyspark.sql import types as T

        schema = T.StructType([f for f in schema.fields if f.name != "file_name"])
        df = read_json_records(spark, f"{root}/part_*/{entity}_*.json", schema).select(
            F.regexp_extract(F.col("_metadata.file_path"), r"/part_(\d+)/", 1).cast("int").alias("part"),
            F.lit(entity).alias("entity"),
            "client_id",
            key.alias("record_key"),
        )
        out = df if out is None else out.unionByName(df)
    return out


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the core tables as JSON Lines record files; return the borrower lines."""
    from duelens.session import scratch_path
    from duelens.sources.json_records import export_core_tables, exported_lines

    p = portfolio(spark, data_dir)
    root = scratch_path(spark, "export")
    paths = export_core_tables(p.core_borrowers(), p.core_credits(), p.core_repayments(), root)
    return exported_lines(spark, paths["clients"])


# ----------------------------------------------------------------- stand-in data

STANDIN_SEED = 20240101


def weighted_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-count category per borrower, drawn with the default weights."""
    from duelens.operators.standins import weighted_assign as run

    return run(current_borrowers(spark, data_dir), "client_id", STANDIN_SEED).select("client_id", "category")


def mask_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers with a fifth of the optional attributes blanked."""
    from duelens.operators.standins import mask_nulls as run

    return run(current_borrowers(spark, data_dir), "client_id", STANDIN_SEED)


def pseudonymous_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one stand-in codes for passports and loan names."""
    from duelens.operators.standins import pseudonymous_ids as run

    p = portfolio(spark, data_dir)
    return run(p.core_borrowers(), p.loans.kept, STANDIN_SEED)


def test_copy_of_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an anonymized copy of the core tables and compute the monthly
    report over the copy (it must equal the report over the originals)."""
    from duelens.operators.standins import anonymized_copy
    from duelens.session import scratch_path

    p = portfolio(spark, data_dir)
    copies = anonymized_copy(p.core_borrowers(), p.core_credits(), p.core_repayments(), STANDIN_SEED)
    root = scratch_path(spark, "copy")
    for name, df in copies.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    loans = spark.read.parquet(f"{root}/loans").select("client_id", "loan_name", "loan_amount")
    pays = spark.read.parquet(f"{root}/payments")
    return rpt.overdue_by_month_and_amount(pays.join(loans, ["client_id", "loan_name"]))


# ----------------------------------------------------------------- modelling


def _units(spark: SparkSession, data_dir: str) -> DataFrame:
    from duelens.plans.modeling import loan_units

    p = portfolio(spark, data_dir)
    # one row per loan, read many times while a model is fitted
    return loan_units(p.loans.kept, p.payments.kept, p.core_borrowers()).checkpoint()


def debtor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of two or three traits with unusually many overdue payments."""
    from duelens.plans.profiles import debtor_profiles as run

    return run(mart(spark, data_dir))


def overdue_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    from duelens.plans.modeling import overdue_correlations as run

    return run(_units(spark, data_dir))


def overdue_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from duelens.plans.modeling import overdue_risk_model as run

    return run(_units(spark, data_dir))


def borrower_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from duelens.plans.modeling import borrower_clusters as run

    return run(_units(spark, data_dir))


def upcoming_overdue_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each instalment of the coming year will be missed, late or short."""
    from duelens.plans.forecast import upcoming_overdue_risk as run

    p = portfolio(spark, data_dir)
    return run(p.loans.kept, p.payments.kept, p.core_borrowers())


def recalibrated_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard points learned from payment history."""
    from duelens.plans.forecast import recalibrated_scorecard as run

    p = portfolio(spark, data_dir)
    return run(p.core_borrowers(), p.payments.kept)


# ----------------------------------------------------------------- streaming


def stream_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the record tables in, loading batches as they complete; the
    per-batch load summary once everything has arrived."""
    from duelens.session import scratch_path
    from duelens.streaming.loader import stream_load_batches as run

    wh = run(spark, data_dir, scratch_path(spark, "stream-load"))
    return wh.load_summary()


def stream_overdue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from duelens.session import scratch_path
    from duelens.streaming.loader import stream_overdue_report as run

    return run(spark, data_dir, scratch_path(spark, "stream-report"))


def stream_notification_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    from duelens.session import scratch_path
    from duelens.streaming.loader import stream_notification_candidates as run

    return run(spark, data_dir, scratch_path(spark, "stream-notices"))
