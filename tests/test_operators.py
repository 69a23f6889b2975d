"""Operator laws: ranking, parts, stand-ins, sketches, exports, notices, streams."""

import datetime as dt
import json
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from duelens import jobs
from duelens.operators.ranking import global_rank
from duelens.operators.split import split_into_batches
from duelens.operators.standins import mask_nulls, pseudonymous_ids, weighted_assign
from duelens.plans import dashboard
from duelens.plans.notices import notification_candidates
from tests.conftest import data_dir


def test_global_rank_follows_order_with_heavy_ties(spark):
    rows = [(i % 3, (i * 7919) % 1000, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int, c int").repartition(7)
    got = [r.c for r in global_rank(df, ["a", "b", "c"], partitions=5).orderBy("rank").collect()]
    want = [r[2] for r in sorted(rows)]
    assert got == want
    ranks = [r["rank"] for r in global_rank(df, ["a", "b", "c"]).select("rank").collect()]
    assert sorted(ranks) == list(range(1, 3001))


def test_split_part_sizes(spark):
    loans = spark.createDataFrame(
        [(i % 4, f"L{i:02d}", dt.datetime(2020, 1, 1 + i // 2)) for i in range(10)],
        "client_id long, loan_name string, loan_start_date timestamp_ntz",
    )
    pays = spark.createDataFrame([(i % 4, f"L{i:02d}", 1) for i in range(10)], "client_id long, loan_name string, payment_number int")
    people = spark.createDataFrame([(k, f"P{k}") for k in range(4)], "client_id long, passport string")
    parts = split_into_batches(people, loans, pays, 5)
    sizes = {r.part: r["count"] for r in parts["loans"].groupBy("part").count().collect()}
    assert [sizes[i] for i in range(1, 6)] == [3, 6, 9, 10, 10]
    pay_sizes = {r.part: r["count"] for r in parts["payments"].groupBy("part").count().collect()}
    assert pay_sizes == sizes
    first = {r.client_id for r in parts["clients"].filter("part = 1").collect()}
    assert first == {r.client_id for r in parts["loans"].filter("part = 1").collect()}


def test_pseudonyms_are_one_to_one_and_seeded(spark):
    people = spark.createDataFrame([(f"{i:02d} 00 {i:06d}",) for i in range(500)], "passport string")
    loans = spark.createDataFrame([(f"ABC-{i:05d}",) for i in range(300)] * 2, "loan_name string")
    a = {(r.kind, r.original): r.stand_in for r in pseudonymous_ids(people, loans, 1).collect()}
    b = {(r.kind, r.original): r.stand_in for r in pseudonymous_ids(people.repartition(5), loans.repartition(3), 1).collect()}
    c = {(r.kind, r.original): r.stand_in for r in pseudonymous_ids(people, loans, 2).collect()}
    assert a == b and a != c
    assert len(a) == 800
    for kind in ("passport", "loan"):
        values = [v for (k, _), v in a.items() if k == kind]
        assert len(set(values)) == len(values)
    assert all(re.fullmatch(r"\d{2} \d{2} \d{6}", v) for (k, _), v in a.items() if k == "passport")
    assert all(re.fullmatch(r"[A-Z]{3}-\d{5}", v) for (k, _), v in a.items() if k == "loan")


def test_weighted_assign_shares_and_reproducibility(spark):
    n = 20000
    df = spark.range(n).withColumnRenamed("id", "client_id")
    weights = (("a", 0.5), ("b", 0.3), ("z", 0.0), ("c", 0.2))
    got = weighted_assign(df, "client_id", 11, weights)
    counts = {r.category: r["count"] for r in got.groupBy("category").count().collect()}
    assert "z" not in counts
    for cat, w in weights:
        if w:
            assert abs(counts[cat] / n - w) <= 3 / math.sqrt(n) + 0.001
    again = weighted_assign(df.repartition(9), "client_id", 11, weights)
    assert got.exceptAll(again).count() == 0


def test_mask_nulls_share(spark):
    n = 20000
    df = spark.range(n).select(F.col("id").alias("client_id"), F.lit("x").alias("region"), F.lit(None).cast("string").alias("phone"))
    masked = mask_nulls(df, "client_id", 3, ["region", "phone"], 0.2)
    share = masked.filter(F.col("region").isNull()).count() / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.2 * 0.8 / n) + 0.001
    assert masked.filter(F.col("phone").isNotNull()).count() == 0
    assert masked.exceptAll(mask_nulls(df.repartition(4), "client_id", 3, ["region", "phone"], 0.2)).count() == 0


@pytest.fixture(scope="module")
def odd_facts(spark):
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd data set")
    facts = jobs.facts(spark, folder).select("client_id", "loan_name", "payment_date", "payment_fact_date")
    return facts.toPandas()


def test_sketch_counts(spark, odd_facts):
    got = {r.period: r for r in dashboard.approx_monthly_loan_count(spark.createDataFrame(odd_facts)).collect()}
    frame = odd_facts.assign(period=pd.to_datetime(odd_facts.payment_date).dt.to_period("M").dt.to_timestamp().dt.date)
    exact = frame.groupby("period")[["client_id", "loan_name"]].apply(lambda g: (len(g.drop_duplicates()), len(g)))
    assert set(got) == set(exact.index)
    for period, (loans, payments) in exact.items():
        r = got[period]
        assert r.payments == payments
        if loans < 100:
            assert r.approx_loans == loans
        assert abs(r.approx_loans - loans) <= 0.05 * loans


def test_delay_quantiles_rank_error(spark, odd_facts):
    got = {r.period: r for r in dashboard.approx_delay_quantiles(spark.createDataFrame(odd_facts)).collect()}
    frame = odd_facts.assign(
        period=pd.to_datetime(odd_facts.payment_date).dt.to_period("M").dt.to_timestamp().dt.date,
        late=(pd.to_datetime(odd_facts.payment_fact_date).dt.normalize() - pd.to_datetime(odd_facts.payment_date).dt.normalize()).dt.days,
    )
    for period, g in frame.groupby("period"):
        values = g["late"].to_numpy()
        for q, col in ((0.5, "p50_days_late"), (0.9, "p90_days_late"), (0.99, "p99_days_late")):
            v = got[period][col]
            assert v in set(values.tolist())
            assert (values <= v).mean() >= q - 0.01
            assert (values < v).mean() <= q + 0.01


def test_json_export_round_trip(spark):
    folder = data_dir("sf0.001")
    lines = jobs.export_json_records(spark, folder).collect()
    core = {r.client_id: r for r in jobs.core_borrowers(spark, folder).collect()}
    assert len(lines) == len(core)
    for row in lines:
        obj = json.loads(row.line)
        assert len(obj) == 13
        want = core[row.client_id]
        assert obj["birth_date"] == want.birth_date.isoformat()
        for k, v in obj.items():
            w = want[k]
            assert v == (w.isoformat() if isinstance(w, dt.date) else w)
        assert "\\u04" not in row.line


def test_reminder_list(spark):
    pays = spark.createDataFrame(
        [
            (1, "A", 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5), 90, 100, True),
            (1, "A", 2, dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 1), 50, 100, True),
            (1, "A", 3, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 9), 100, 100, True),
            (1, "A", 4, dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 1), 100, 100, False),
        ],
        "client_id long, loan_name string, payment_number smallint, payment_date timestamp_ntz, "
        "payment_fact_date timestamp_ntz, paid_fact_amount int, paid_amount int, status boolean",
    )
    t = dt.datetime(2024, 5, 1, 10, 0, 0, 123456)
    # notices invented for the test; the bounced one is logged twice
    notices = spark.createDataFrame(
        [
            (10, 1, "A", 1, "sms", t, "delivered"),
            (11, 1, "A", 2, "email", t, "bounced"),
            (11, 1, "A", 2, "email", t, "bounced"),
            (12, 1, "A", 2, None, t + dt.timedelta(days=1), "failed"),
        ],
        "notice_id long, client_id long, loan_name string, payment_number int, channel string, sent_ts timestamp_ntz, outcome string",
    )
    people = spark.createDataFrame([(1, "Name", "+70000000000")], "client_id long, fio string, phone string")
    got = {r.payment_number: r for r in notification_candidates(pays, notices, people, pays.select("client_id", "loan_name").distinct()).collect()}
    assert set(got) == {2, 3}
    assert (got[2].attempts, got[2].last_attempt, got[2].shortfall, got[2].days_late) == (2, t + dt.timedelta(days=1), 50, 0)
    assert (got[3].attempts, got[3].last_attempt, got[3].days_late) == (0, None, 8)


def test_streamed_reminders_equal_batch(spark):
    folder = data_dir("sf0.001")
    streamed = jobs.stream_notification_candidates(spark, folder)
    batch = jobs.notification_candidates(spark, folder)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_streamed_load_equals_batch_load(spark):
    folder = data_dir("sf0.001")
    streamed = sorted(tuple(r) for r in jobs.stream_load_batches(spark, folder).collect())
    loaded = sorted(tuple(r) for r in jobs.load_all_batches(spark, folder).collect())
    assert streamed == loaded
    report = jobs.stream_overdue_report(spark, folder).collect()
    assert [tuple(r) for r in report] == [tuple(r) for r in jobs.overdue_by_month_and_amount(spark, folder).collect()]


def test_vintage_curve_against_brute_force(spark):
    folder = data_dir("sf0.001")
    from duelens.plans.report import vintage_overdue_curve

    facts = jobs.facts(spark, folder)
    got = {(r.cohort, r.month_on_book): (r.loans, r.flagged_loans) for r in vintage_overdue_curve(facts).collect()}
    frame = facts.select("client_id", "loan_name", "loan_start_date", "payment_number", "status").toPandas()
    want = {}
    for _, g in frame.groupby(["client_id", "loan_name"]):
        start = pd.Timestamp(g["loan_start_date"].iloc[0])
        cohort = dt.date(start.year, 3 * ((start.month - 1) // 3) + 1, 1)
        flagged = g.loc[g["status"], "payment_number"]
        first = int(flagged.min()) if len(flagged) else None
        for m in range(1, int(g["payment_number"].max()) + 1):
            loans, hit = want.get((cohort, m), (0, 0))
            want[(cohort, m)] = (loans + 1, hit + (1 if first is not None and first <= m else 0))
    assert got == want


def test_join_form_of_report_equals_single_scan(spark):
    from duelens.plans import report

    facts = jobs.facts(spark, data_dir("odd" if os.path.isdir(data_dir("odd")) else "sf0.001"))
    joined = report.combine_monthly(report.monthly_active(facts).drop("total_clients"), report.monthly_overdue(facts))
    assert [tuple(r) for r in joined.collect()] == [tuple(r) for r in report.overdue_by_month_and_amount(facts).collect()]
