"""Forecasts rank held-out payments well and know nothing of the time after their cutoff."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from duelens import jobs
from duelens.plans import forecast
from duelens.plans.credit import risk_score
from tests.conftest import data_dir

CUTOFF, SCORE_CUTOFF = dt.date(2025, 1, 1), dt.date(2024, 1, 1)


def area_under_curve(score: pd.Series, label: pd.Series) -> float:
    rank, bad = score.astype(float).rank(), label.astype(bool)
    return (rank[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / bad.sum() / (~bad).sum()


@pytest.fixture(scope="module")
def tables(spark):
    p = jobs.portfolio(spark, data_dir("sf0.1"))
    return p.loans.kept.checkpoint(), p.payments.kept.checkpoint(), p.core_borrowers().checkpoint()


def test_coming_instalments(tables):
    loans, payments, borrowers = tables
    found = forecast.upcoming_overdue_risk(loans, payments, borrowers).toPandas()
    due = forecast.payment_schedule(loans.filter(F.col("loan_start_date") < F.lit(CUTOFF))).filter(
        F.col("due_date").between(F.lit(CUTOFF), F.lit(dt.date(2025, 12, 31)))
    )
    early = payments.filter(F.col("payment_fact_date") < F.lit(CUTOFF)).select(*forecast.PAYMENT)
    assert len(found) == due.join(early, forecast.PAYMENT, "left_anti").count() > 1000
    assert area_under_curve(found.probability, found.label) >= 0.65
    assert abs(found.probability.mean() - found.label.mean()) <= 0.05

    later = F.col("payment_fact_date") >= F.lit(CUTOFF)
    changed = payments.filter(~later | (F.col("payment_number") % 2 == 0)).withColumn("status", F.col("status") | later)
    other = forecast.upcoming_overdue_risk(loans, changed, borrowers).toPandas()
    key = forecast.PAYMENT
    both = found.merge(other, on=key)
    assert len(both) == len(found) and (both.probability_x == both.probability_y).all()
    assert other.label.all()


def test_new_points_beat_the_default_scorecard(tables):
    _, payments, borrowers = tables
    points = forecast.recalibrated_scorecard(borrowers, payments)
    known = {(r.factor, r.category): r.points for r in points.collect()}
    factors = forecast.score_factors(borrowers, SCORE_CUTOFF).toPandas().replace({np.nan: None})
    assert set(known) == {(f, c) for f in forecast.SCORE_FACTORS for c in factors[f].unique()}
    factors["score"] = [sum(known[f, row[f]] for f in forecast.SCORE_FACTORS) for row in factors.to_dict("records")]
    later = F.col("payment_fact_date") >= F.lit(SCORE_CUTOFF)
    held_out = payments.filter(later).select("client_id", "status").toPandas().merge(factors, on="client_id")
    held_out = held_out.merge(risk_score(borrowers, SCORE_CUTOFF).filter("risk IS NOT NULL").toPandas(), on="client_id")
    assert held_out.client_id.nunique() >= 1000
    new, old = (area_under_curve(held_out[c], held_out.status) for c in ("score", "risk"))
    assert new >= 0.65 and new >= old + 0.02
    assert {tuple(r) for r in forecast.recalibrated_scorecard(borrowers, payments.filter(~later)).collect()} == {(*k, p) for k, p in known.items()}


def test_without_history(tables):
    loans, payments, borrowers = tables
    loan = loans.filter("payment_numbers > 20").limit(1).checkpoint()
    found = forecast.upcoming_overdue_risk(loan, payments.limit(0), borrowers, dt.date(2010, 1, 1), dt.date(2030, 1, 1))
    assert found.count() == 0
    assert forecast.recalibrated_scorecard(borrowers, payments.limit(0)).filter("points <> 0").count() == 0
