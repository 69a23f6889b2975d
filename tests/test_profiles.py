"""Profiles of typical debtors against counting every combination."""

from fractions import Fraction
from itertools import combinations

import pandas as pd

from duelens import jobs
from duelens.plans.profiles import debtor_profiles
from tests import golden
from tests.conftest import data_dir
from tests.test_load_rules import _band, _bucket, _days, _norm, _text, expected


def _counted(rows, min_share):
    """profile -> (clients, payments, overdue payments), by trying every choice of traits on every row."""
    groups = {}
    for r in rows:
        values = {
            "gender": _norm(r["gender"]), "education": _norm(r["education"]), "job_type": _norm(r["job_type"]),
            "family_status": _norm(r["family_status"]), "region": _norm(r["region"]),
            "count_of_children": _text(r["count_of_children"]), "age_band": _band(_days(r["payment_date"], r["birth_date"]) // 365),
            "loan_amount_bucket": _bucket(r["loan_amount"]),
        }
        for size in range(4):
            for some in combinations(values.items(), size):
                clients, n, late = groups.get(some, (set(), 0, 0))
                clients.add(r["client_id"])
                groups[some] = (clients, n + 1, late + int(bool(r["status"])))
    share = {parts: Fraction(late, n) for parts, (_, n, late) in groups.items()}
    everyone = len(groups[()][0])
    return {
        "; ".join(t if v is None else f"{t}={v}" for t, v in parts): (len(clients), n, late)
        for parts, (clients, n, late) in groups.items()
        if len(parts) > 1 and len(clients) >= Fraction(str(min_share)) * everyone
        and all(share[parts] > share[parts[:i] + parts[i + 1 :]] for i in range(len(parts)))
    }


def _found(frame):
    return {r.profile: (r.clients, r.payments, r.overdue_payments) for r in frame.collect()}


def test_profiles_against_every_combination(spark):
    mart = expected("odd")["mart"]
    want = _counted(mart.to_dict("records"), 0.02)
    frame = jobs.debtor_profiles(spark, data_dir("odd"))
    assert len(want) > 50 and _found(frame) == want
    total = Fraction(int(mart["status"].sum()), len(mart))
    for r in frame.collect():
        share = Fraction(r.overdue_payments, r.payments)
        assert abs(r.share - share) < 1e-12 and abs(r.lift - share / total) < 1e-9


def test_profiles_of_few_rows(spark):
    """Nulls are values; no payments, or none overdue, give no profile."""
    mart = jobs.load_portfolio(golden.deliveries(spark)).mart()
    rows = pd.DataFrame([r.asDict() for r in mart.collect()]).to_dict("records")
    want = _counted(rows, 0.3)
    assert want and _found(debtor_profiles(mart, 0.3)) == want
    assert debtor_profiles(mart.filter("NOT status")).count() == debtor_profiles(mart.limit(0)).count() == 0
