"""Deliveries that arrive in many files or are interrupted load like any others."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from duelens.operators.standins import passport_code, pseudonym_map
from duelens.plans.modeling import overdue_correlations
from duelens.sources.tables import read_deliveries
from duelens.streaming.loader import stream_load_batches, stream_notification_candidates
from duelens.warehouse import Warehouse
from duelens import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def in_parts(spark, tmp_path_factory):
    """The smallest tables as folders of three files, every batch spread over all of them."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for table in ("borrowers", "credits", "repayments", "notices"):
        rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
        rows.repartition(3).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def summary(wh):
    return sorted(map(tuple, wh.load_summary().collect()))


def test_streams_read_every_part_file(spark, in_parts, scratch):
    expected = Warehouse(spark, os.path.join(scratch, "batch"))
    expected.load_all(read_deliveries(spark, in_parts))
    root = os.path.join(scratch, "stream")
    streamed = stream_load_batches(spark, in_parts, root)
    assert summary(streamed) == summary(expected)
    assert summary(stream_load_batches(spark, in_parts, root)) == summary(expected)  # a second run changes nothing
    reminders = stream_notification_candidates(spark, in_parts, os.path.join(scratch, "notices"))
    batch = jobs.notification_candidates(spark, in_parts)
    assert reminders.count() == batch.count() > 0


def test_stopped_load_reports_like_an_unbroken_one(spark, in_parts, scratch):
    deliveries = read_deliveries(spark, in_parts)
    whole, stopped = (Warehouse(spark, os.path.join(scratch, name)) for name in ("whole", "stopped"))
    whole.load_batch(deliveries, 1)
    whole.load_batch(deliveries, 2)
    stopped.load_batch(deliveries, 1)

    def stop(table: str) -> None:
        if table == "core.payments":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        stopped.load_batch(deliveries, 2, stop)
    stopped.load_batch(deliveries, 2)
    assert summary(stopped) == summary(whole)


def test_correlation_with_a_constant_is_null(spark):
    units = spark.createDataFrame(
        [(0.5, 10, 30, 1.0, 100, 12), (0.1, 10, 40, 2.0, 300, 12)],
        "y double, income int, age int, count_of_children double, loan_amount int, payment_numbers int",
    )
    found = {r.feature: (r.correlation, r.slope) for r in overdue_correlations(units).collect()}
    assert found["income"] == (None, None)
    assert found["age"][0] == pytest.approx(-1.0)


def test_stand_ins_are_never_originals(spark):
    # made-up passports that are the very codes a first, smaller portfolio got as stand-ins
    first = spark.range(400).select(passport_code(F.col("id")).alias("passport"))
    taken = pseudonym_map(first, "passport", 3, "passport").select(F.col("stand_in").alias("passport"))
    codes = pseudonym_map(taken, "passport", 3, "passport")
    assert codes.count() == 400 == codes.select("stand_in").distinct().count()
    assert codes.join(taken, F.col("stand_in") == F.col("passport")).count() == 0


def test_reminders_follow_later_payments_and_notices(spark, scratch):
    """A second run takes in what came since the first, and ends like one run over everything."""
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "state")
    for run in (0, 1):
        for table in ("borrowers", "credits", "repayments", "notices"):
            rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
            if table in ("repayments", "notices"):
                rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == run).write.mode("append").parquet(f"{inbox}/{table}.parquet")
            elif run == 0:
                rows.write.parquet(f"{inbox}/{table}.parquet")
        found = stream_notification_candidates(spark, inbox, root)
        expected = jobs.notification_candidates(spark, inbox)
        assert found.dtypes == expected.dtypes
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) != []
