"""The record-level checks against their plain-SQL statements, run in DuckDB."""

import math
import os

import duckdb
import pytest

from duelens import jobs
from duelens.operators import checks_sql
from tests.conftest import data_dir

CASES = {
    "check_not_null": checks_sql.CHECK_NOT_NULL_SQL,
    "check_domain": checks_sql.CHECK_DOMAIN_SQL,
    "check_unique": checks_sql.CHECK_UNIQUE_SQL,
    "check_foreign_key": checks_sql.CHECK_FOREIGN_KEY_SQL,
    "conform_schema": checks_sql.CONFORM_SCHEMA_SQL,
    "duplicate_passports": checks_sql.DUPLICATE_PASSPORTS_SQL,
    "discover_batches": checks_sql.DISCOVER_BATCHES_SQL,
    "last_loaded_batch": checks_sql.LAST_LOADED_BATCH_SQL,
}
SETS = [s for s in ("odd", "sf0.1") if os.path.isdir(data_dir(s))]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("data", SETS)
def test_query_equals_sql(spark, name, data):
    folder = data_dir(data)
    con = duckdb.connect()
    for t in ("borrowers", "credits", "repayments"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(CASES[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, folder).collect()), key=repr)
    assert got == want
