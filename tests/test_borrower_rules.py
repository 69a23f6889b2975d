"""Borrower upserts with passport clashes, checked against the brute-force model."""

import datetime as dt
import os

import pandas as pd
import pytest

from duelens.operators.acceptance import accept_borrowers, current_borrowers
from duelens.schemas import BORROWER_COLUMNS, BORROWERS_RAW, CREDITS_RAW, REPAYMENTS_RAW
from tests import model
from tests.conftest import data_dir


def person(cid, passport, batch, income=50000, gender="Мужчина", children=1.0):
    # invented borrower records for the test
    return (cid, f"Name {cid}", passport, gender, dt.date(1980, 1, 1), "Высшее", children, "ИП", None, None,
            None, None, income, f"part_{batch}/clients_{batch}.json")


CHAIN = [
    # batch 1: client 1 sent twice with different values -> both refused; 5 is fine
    person(1, "P1", 1), person(1, "P1", 1, income=60000), person(5, "P5", 1),
    # batch 2: P1 is free again, so client 2 takes it; client 1 takes P2
    person(2, "P1", 2), person(1, "P2", 2), person(5, "P5", 2, income=70000),
    # batch 3: client 1 back on P1 (held by 2) and 3 on P3; 6 and 7 share P6 in one batch
    person(1, "P1", 3), person(3, "P3", 3), person(6, "P6", 3), person(7, "P6", 3),
    # batch 4: 3 moves to P4 (refused), 4 takes P3 (refused), 6 takes P6 now, odd values
    person(3, "P4", 4), person(4, "P3", 4), person(6, "P6", 4), person(8, "P8", 4, gender=" Мужчина"),
    person(9, "P9", 4, children=1.5), person(9, "P9", 4, children=1.5),
]


def _compare(spark, rows_df: pd.DataFrame, df=None):
    empty_c = pd.DataFrame(columns=[f.name for f in CREDITS_RAW.fields])
    empty_r = pd.DataFrame(columns=[f.name for f in REPAYMENTS_RAW.fields])
    want = model.load(rows_df, empty_c, empty_r)["core_borrowers"]
    if df is None:
        df = spark.createDataFrame(rows_df.astype(object).where(rows_df.notna(), None).values.tolist(), BORROWERS_RAW)
    got = current_borrowers(accept_borrowers(df).history).select(*BORROWER_COLUMNS).collect()

    def norm(v):
        if v is None or (isinstance(v, float) and v != v):
            return None
        return v.item() if hasattr(v, "item") else v

    got_rows = sorted(tuple(norm(r[c]) for c in BORROWER_COLUMNS) for r in got)
    want_rows = sorted(tuple(norm(v) for v in row) for row in want[list(BORROWER_COLUMNS)].itertuples(index=False, name=None))
    assert got_rows == want_rows
    return got_rows


def test_passport_chain(spark):
    frame = pd.DataFrame(CHAIN, columns=[f.name for f in BORROWERS_RAW.fields])
    rows = _compare(spark, frame)
    holders = {r[0]: r[2] for r in rows}
    assert holders == {1: "P2", 2: "P1", 3: "P3", 5: "P5", 6: "P6"}


def test_refusal_reasons(spark):
    df = spark.createDataFrame(CHAIN, BORROWERS_RAW)
    recs = accept_borrowers(df).records
    reasons = {(r.client_id, r.batch): r.reason for r in recs.collect() if r.reason}
    assert reasons[(1, 1)] == "conflict" and reasons[(1, 3)] == "conflict"
    assert reasons[(7, 3)] == "conflict" and reasons[(4, 4)] == "conflict"
    assert reasons[(8, 4)] == "domain" and reasons[(9, 4)] == "type"


def test_clashes_in_delivered_data(spark):
    folder = data_dir("sf0.1")
    if not os.path.isdir(folder):
        pytest.skip("no sf0.1 data set")
    from duelens.sources.tables import read_table

    _compare(spark, pd.read_parquet(os.path.join(folder, "borrowers.parquet")), read_table(spark, folder, "borrowers"))
