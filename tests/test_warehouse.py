"""Warehouse loads: batch gate, summaries, quarantine, published view, reruns."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from duelens.operators.acceptance import load_portfolio
from duelens.plans.report import overdue_by_month_and_amount
from duelens.schemas import BORROWER_COLUMNS, REPORT_VIEW
from duelens.sources.tables import Deliveries, read_deliveries
from duelens.streaming.loader import load_partial_deliveries
from duelens.warehouse import LoadRefused, Warehouse
from tests import golden, model
from tests.conftest import data_dir

REASONS = ("not_null", "domain", "type", "conflict", "orphan")


def test_gate_refuses_out_of_order_and_incomplete(spark, scratch):
    d = golden.deliveries(spark, with_changes=True)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    with pytest.raises(LoadRefused):
        wh.load_batch(d, 2)
    with pytest.raises(LoadRefused):
        wh.load_batch(d, 0)
    assert not os.path.exists(os.path.join(scratch, "wh"))
    wh.load_batch(d, 1)
    with pytest.raises(LoadRefused):
        wh.load_batch(d, 1)
    no_payments = Deliveries(d.borrowers, d.credits, d.repayments.filter(F.col("file_name").contains("_1.")))
    with pytest.raises(LoadRefused):
        wh.load_batch(no_payments, 2)
    assert wh.last_loaded_batch() == 1
    wh.load_batch(d, 2)
    assert wh.last_loaded_batch() == 2
    assert wh.load_all(d) == []


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("stop_at", ["staging.clients", "core.loans", "mart.data_mart"])
def test_rerun_after_stop_matches_uninterrupted(spark, scratch, stop_at):
    d = golden.deliveries(spark, with_changes=True)
    whole = Warehouse(spark, os.path.join(scratch, "whole"))
    whole.load_all(d)
    wh = Warehouse(spark, os.path.join(scratch, "stopped"))
    state = {"batch": 1}

    class Stop(Exception):
        pass

    def on_write(table):
        if table == "load_log":
            state["batch"] += 1
        elif table == stop_at and state["batch"] == 2:
            raise Stop()

    with pytest.raises(Stop):
        wh.load_all(d, on_write)
    wh.load_all(d)
    assert _rows(wh.row_counts(), ["layer", "table_name", "row_count"]) == _rows(
        whole.row_counts(), ["layer", "table_name", "row_count"]
    )
    mart_cols = ["client_id", "loan_name", "payment_number", "income", "status"]
    assert _rows(wh.table("mart", "data_mart"), mart_cols) == _rows(whole.table("mart", "data_mart"), mart_cols)
    pay_cols = ["client_id", "loan_name", "payment_number", "status"]
    assert _rows(wh.table("core", "payments"), pay_cols) == _rows(whole.table("core", "payments"), pay_cols)


@pytest.fixture(scope="module")
def odd_load(spark):
    import tempfile

    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd data set")
    d = read_deliveries(spark, folder)
    wh = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="duelens-wh-"), "wh"))
    summary = wh.load_all(d)
    want = model.load(*(pd.read_parquet(os.path.join(folder, f"{t}.parquet")) for t in ("borrowers", "credits", "repayments")))
    return d, wh, summary, want


def test_summary_matches_model(odd_load):
    _, wh, summary, want = odd_load
    got = sorted((s.batch, s.entity, s.records_read, s.records_rejected, s.rows_added) for s in summary)
    assert got == sorted(tuple(r) for r in want["summary"].itertuples(index=False, name=None))
    recorded = sorted(tuple(r) for r in wh.load_summary().collect())
    assert recorded == got


def test_tables_match_pure_plan(spark, odd_load):
    d, wh, _, _ = odd_load
    p = load_portfolio(d)
    assert _rows(wh.table("core", "clients"), BORROWER_COLUMNS) == _rows(p.core_borrowers(), BORROWER_COLUMNS)
    cols = ["client_id", "loan_name", "payment_number", "payment_fact_date", "paid_fact_amount", "status"]
    assert _rows(wh.table("core", "payments"), cols) == _rows(p.core_repayments(), cols)
    staged = wh.table("staging", "clients")
    assert staged.count() == staged.select("passport").distinct().count() == staged.select("client_id").distinct().count()


def test_quarantine_matches_model(spark, odd_load):
    _, wh, _, want = odd_load
    q = want["quarantine"].copy()
    q["rank"] = q["reason"].map(REASONS.index)
    q = q.sort_values("rank").drop_duplicates(["table_name", "file_name", "client_id", "record_key"])
    expected = sorted(q[["table_name", "file_name", "client_id", "record_key", "reason"]].itertuples(index=False, name=None))
    stored = spark.read.parquet(os.path.join(wh.root, "quarantine"))
    from duelens.operators.checks import REASON_ORDER

    order = F.create_map(*[x for i, r in enumerate(REASON_ORDER) for x in (F.lit(r), F.lit(i))])
    firsts = (
        stored.groupBy("table_name", "file_name", "client_id", "record_key")
        .agg(F.min(F.element_at(order, F.col("reason"))).alias("r"))
        .select("table_name", "file_name", "client_id", "record_key",
                F.element_at(F.array(*[F.lit(r) for r in REASON_ORDER]), F.col("r") + 1).alias("reason"))
    )
    assert sorted(tuple(r) for r in firsts.collect()) == expected
    from duelens.operators.checks import quarantine_bad_records

    p = load_portfolio(odd_load[0])
    planned = quarantine_bad_records(p.borrowers, p.loans, p.payments)
    assert sorted(tuple(r) for r in planned.collect()) == expected


def test_published_view_follows_the_mart(spark, odd_load):
    d, wh, _, _ = odd_load
    wh.publish_report()
    view = spark.table(f"{wh.databases['mart']}.{REPORT_VIEW}").collect()
    direct = overdue_by_month_and_amount(wh.table("mart", "data_mart")).collect()
    assert [tuple(r) for r in view] == [tuple(r) for r in direct]
    pure = overdue_by_month_and_amount(load_portfolio(d).mart()).collect()
    assert [tuple(r) for r in view] == [tuple(r) for r in pure]


def test_loads_bring_batches_to_the_tables(spark, odd_load):
    """Looking a batch's keys up shuffles the batch, never the core table; creating tables again changes nothing."""
    wh = odd_load[1]
    before = wh.row_counts().collect()
    again = Warehouse(spark, wh.root, wh.databases)
    again.init_warehouse()
    assert again.row_counts().collect() == before
    for table, key in (("loans", ["client_id", "loan_name"]), ("payments", ["client_id", "loan_name", "payment_number"])):
        known = again.table("core", table).select(*key)
        joined = known.sample(0.5).hint("merge").repartition(3).join(known.hint("merge"), key, "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1, plan


def test_deliveries_in_pieces(spark, scratch):
    """A batch loads in the run in which its last piece comes; pieces that come again count once."""
    deliveries = golden.deliveries(spark, with_changes=True)
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "load")
    tables = {"borrowers": deliveries.borrowers, "credits": deliveries.credits, "repayments": deliveries.repayments}

    def arrive(name, rows, piece):
        rows.withColumn("piece", F.lit(piece)).write.mode("append").parquet(f"{inbox}/{name}.parquet")

    for name, rows in tables.items():
        rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("records")).write.mode("append").parquet(f"{inbox}/manifests.parquet")
        arrive(name, rows if name != "repayments" else rows.filter("payment_number = 1"), "first")
    assert load_partial_deliveries(spark, inbox, root) == []
    arrive("repayments", deliveries.repayments.filter("payment_number = 1"), "first")
    arrive("repayments", deliveries.repayments.filter("payment_number > 1 AND file_name LIKE '%1.json'"), "second")
    assert {s.batch for s in load_partial_deliveries(spark, inbox, root)} == {1}
    arrive("repayments", deliveries.repayments.filter("payment_number > 1 AND file_name LIKE '%2.json'"), "second of 2")
    assert {s.batch for s in load_partial_deliveries(spark, inbox, root)} == {2}
    whole = Warehouse(spark, os.path.join(scratch, "whole"))
    whole.load_all(deliveries)
    assert sorted(map(tuple, Warehouse(spark, f"{root}/warehouse").load_summary().collect())) == sorted(map(tuple, whole.load_summary().collect()))


def test_whole_pieces_are_found_once(spark, scratch, monkeypatch):
    """Which pieces count is worked out once in a run, not again for each batch that it loads."""
    given = []
    monkeypatch.setattr(Warehouse, "load_all", lambda _self, deliveries: given.append(deliveries) or [])
    deliveries = golden.deliveries(spark, with_changes=True)
    for name in ("borrowers", "credits", "repayments"):
        rows = getattr(deliveries, name)
        rows.withColumn("piece", F.lit("only")).write.parquet(f"{scratch}/inbox/{name}.parquet")
        rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("records")).write.mode("append").parquet(f"{scratch}/inbox/manifests.parquet")
    load_partial_deliveries(spark, f"{scratch}/inbox", f"{scratch}/load")
    records = given[0].repayments
    assert records.count() == deliveries.repayments.count()
    assert "Aggregate" not in records._jdf.queryExecution().optimizedPlan().toString()
