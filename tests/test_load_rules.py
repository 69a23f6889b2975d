"""The accepted tables, the mart and the report against a record-at-a-time model."""

import datetime as dt
import os

import pandas as pd
import pytest

from duelens import jobs
from tests import model
from tests.conftest import data_dir

SETS = [s for s in ("sf0.001", "odd") if os.path.isdir(data_dir(s))]


def _model(name):
    folder = data_dir(name)
    b = pd.read_parquet(os.path.join(folder, "borrowers.parquet"))
    c = pd.read_parquet(os.path.join(folder, "credits.parquet"))
    r = pd.read_parquet(os.path.join(folder, "repayments.parquet"))
    return model.load(b, c, r)


_cache = {}


def expected(name):
    if name not in _cache:
        _cache[name] = _model(name)
    return _cache[name]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def as_set(df_rows, cols):
    return {tuple(_norm(r[c]) for c in cols) for r in df_rows}


@pytest.mark.parametrize("name", SETS)
def test_core_borrowers(spark, name):
    got = jobs.core_borrowers(spark, data_dir(name)).collect()
    want = expected(name)["core_borrowers"]
    cols = list(want.columns)
    assert as_set(got, cols) == as_set(want.to_dict("records"), cols)


@pytest.mark.parametrize("name", SETS)
def test_core_credits(spark, name):
    df = jobs.core_credits(spark, data_dir(name))
    got = df.collect()
    want = expected(name)["core_credits"]
    cols = [c for c in want.columns if c != "batch"]
    assert as_set(got, cols) == as_set(want.to_dict("records"), cols)
    ids = [r["id"] for r in got]
    assert len(set(ids)) == len(ids) and None not in ids


@pytest.mark.parametrize("name", SETS)
def test_core_repayments_and_ids(spark, name):
    got = jobs.core_repayments(spark, data_dir(name)).collect()
    want = expected(name)["core_repayments"]
    cols = [c for c in want.columns if c != "batch"]
    assert as_set(got, cols) == as_set(want.to_dict("records"), cols)
    batch_of = {(r["client_id"], r["loan_name"], r["payment_number"]): r["batch"] for r in want.to_dict("records")}
    by_batch = {}
    for r in got:
        by_batch.setdefault(batch_of[(r["client_id"], r["loan_name"], r["payment_number"])], []).append(r["id"])
    order = sorted(by_batch)
    for a, b in zip(order, order[1:]):
        assert max(by_batch[a]) < min(by_batch[b])


@pytest.mark.parametrize("name", SETS)
def test_mart(spark, name):
    df = jobs.append_mart(spark, data_dir(name))
    assert len(df.columns) == 21
    got = df.collect()
    want = expected(name)["mart"]
    cols = list(want.columns)
    assert as_set(got, cols) == as_set(want.to_dict("records"), cols)


@pytest.mark.parametrize("name", SETS)
def test_report(spark, name):
    got = jobs.overdue_by_month_and_amount(spark, data_dir(name)).collect()
    want = model.report(expected(name)["mart"])
    cols = list(want.columns)
    got_rows = [tuple(_norm(r[c]) if c != "pct_overdue_loans" else float(r[c]) for c in cols) for r in got]
    want_rows = [tuple(_norm(v) for v in row) for row in want.itertuples(index=False, name=None)]
    assert got_rows == want_rows
    for r in got:
        assert r["total_overdue_loans"] <= r["total_loans"]


@pytest.mark.parametrize("name", SETS)
def test_facts_are_the_mart_without_borrower_columns(spark, name):
    p = jobs.portfolio(spark, data_dir(name))
    cols = ["client_id", "loan_name", "payment_number", "loan_amount", "paid_amount", "paid_fact_amount", "status"]
    facts = p.facts().select(*cols)
    mart = p.mart().select(*cols)
    assert facts.count() == mart.count()
    assert facts.exceptAll(mart).count() == 0 and mart.exceptAll(facts).count() == 0


@pytest.mark.parametrize("name", SETS)
def test_planned_mart(spark, name):
    got = jobs.portfolio(spark, data_dir(name)).mart().drop("batch").collect()
    want = expected(name)["mart"]
    cols = list(want.columns)
    assert as_set(got, cols) == as_set(want.to_dict("records"), cols)


def _text(v):
    v = _norm(v)
    if v is None:
        return None
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return str(v)


@pytest.mark.parametrize("name", SETS)
def test_mart_drift_against_brute_force(spark, name):
    want_model = expected(name)
    current = {r["client_id"]: r for r in want_model["core_borrowers"].to_dict("records")}
    cols = ["fio", "passport", "gender", "birth_date", "education", "count_of_children", "job_type",
            "region", "family_status", "income"]
    want = set()
    for r in want_model["mart"].to_dict("records"):
        cur = current[r["client_id"]]
        for c in cols:
            a, b = _text(r[c]), _text(cur[c])
            if a != b:
                want.add((_norm(r["client_id"]), r["loan_name"], _norm(r["payment_number"]), c, a, b))
    got = {tuple(x) for x in jobs.mart_drift(spark, data_dir(name)).collect()}
    assert got == want


def _days(a, b):
    return (pd.Timestamp(a).normalize() - pd.Timestamp(b).normalize()).days


@pytest.mark.parametrize("name", SETS)
def test_debtor_tables_against_brute_force(spark, name):
    from duelens.plans import dashboard

    model_run = expected(name)
    mart = model_run["mart"]
    current = {r["client_id"]: r for r in model_run["core_borrowers"].to_dict("records")}
    p = jobs.portfolio(spark, data_dir(name))

    want = {}
    for r in mart[mart["status"]].to_dict("records"):
        d = want.setdefault(r["client_id"], {"loans": set(), "n": 0, "late": 0, "paid": 0, "short": 0, "max": None})
        d["loans"].add(r["loan_name"])
        d["n"] += 1
        d["late"] += int(r["payment_fact_date"] > r["payment_date"])
        d["paid"] += int(r["paid_fact_amount"])
        d["short"] += max(int(r["paid_amount"]) - int(r["paid_fact_amount"]), 0)
        lag = _days(r["payment_fact_date"], r["payment_date"])
        d["max"] = lag if d["max"] is None else max(d["max"], lag)
    rows = {
        c: (current[c]["fio"], _norm(current[c]["region"]), current[c]["job_type"], len(d["loans"]), d["n"], d["late"],
            d["paid"], d["short"], max(d["max"], 0))
        for c, d in want.items()
    }
    got = {r.client_id: tuple(r)[1:] for r in dashboard.debtor_summary(p.facts(), p.core_borrowers()).collect()}
    assert got == rows

    short, flagged = {}, {}
    for r in mart.to_dict("records"):
        short[r["client_id"]] = short.get(r["client_id"], 0) + max(int(r["paid_amount"]) - int(r["paid_fact_amount"]), 0)
        flagged[r["client_id"]] = flagged.get(r["client_id"], 0) + int(bool(r["status"]))
    order = sorted((c for c in short if short[c] > 0), key=lambda c: (-short[c], c))[:10]
    top = [(i + 1, c, short[c], flagged[c]) for i, c in enumerate(order)]
    assert [tuple(r) for r in dashboard.top_debtors(p.facts(), 10).collect()] == top


@pytest.mark.parametrize("name", SETS)
def test_segments_against_brute_force(spark, name):
    from duelens.plans import dashboard

    mart = expected(name)["mart"]
    rows = mart[mart["status"] & (pd.to_datetime(mart["payment_date"]).dt.year == 2023)]
    want = {}
    for dim in ("region", "gender", "job_type"):
        counts = {}
        for r in rows.to_dict("records"):
            v = _norm(r[dim])
            n, people = counts.get(v, (0, set()))
            people.add(r["client_id"])
            counts[v] = (n + 1, people)
        levels = sorted({n for n, _ in counts.values()}, reverse=True)
        for v, (n, people) in counts.items():
            want[(dim, v)] = (n, len(people), levels.index(n) + 1)
    got = {(r.dimension, r.value): (r.flagged_payments, r.debtors, r.rank)
           for r in dashboard.overdue_by_segment(jobs.portfolio(spark, data_dir(name)).mart(), 2023).collect()}
    assert got == want


def _bucket(a):
    return model.bucket(int(a))


def _band(age):
    for label, lo, hi in (("18-25", 18, 25), ("26-35", 26, 35), ("36-45", 36, 45), ("46-60", 46, 60), ("61-75", 61, 75)):
        if lo <= age <= hi:
            return label
    return "other"


@pytest.mark.parametrize("name", SETS)
def test_delays_and_traits_against_brute_force(spark, name):
    from duelens.plans import dashboard

    mart = expected(name)["mart"]
    p = jobs.portfolio(spark, data_dir(name))
    delays = {}
    traits = {}
    for r in mart.to_dict("records"):
        due = pd.Timestamp(r["payment_date"])
        key = (dt.date(due.year, due.month, 1), _days(r["payment_fact_date"], r["payment_date"]))
        n, s = delays.get(key, (0, 0))
        delays[key] = (n + 1, s + int(r["paid_fact_amount"] < r["paid_amount"]))
        age = _days(r["payment_date"], r["birth_date"]) // 365
        values = {
            "gender": _norm(r["gender"]), "education": _norm(r["education"]), "job_type": _norm(r["job_type"]),
            "family_status": _norm(r["family_status"]), "region": _norm(r["region"]),
            "count_of_children": _text(r["count_of_children"]), "age_band": _band(age),
            "loan_amount_bucket": _bucket(r["loan_amount"]),
        }
        for t, v in values.items():
            n, o = traits.get((t, v), (0, 0))
            traits[(t, v)] = (n + 1, o + int(bool(r["status"])))
    got = {(r.period, r.days_late): (r.payments, r.short_payments)
           for r in dashboard.payment_delay_distribution(p.facts()).collect()}
    assert got == delays
    got = {(r.trait, r.value): (r.payments, r.overdue_payments) for r in dashboard.overdue_rate_by_trait(p.mart()).collect()}
    assert got == traits
