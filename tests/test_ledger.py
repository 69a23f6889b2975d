"""Ledger jobs against versions that go through every rouble, month and batch one at a time."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from duelens import jobs
from duelens.plans import ledger, report
from tests.conftest import data_dir

LOANS = "client_id long, loan_name string, loan_amount int, loan_start_date timestamp_ntz, payment_numbers smallint, paid_amount int"
PAYMENTS = "client_id long, loan_name string, payment_number smallint, payment_fact_date timestamp_ntz, paid_fact_amount int"


def add_months(day: dt.date, months: int) -> dt.date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    after = dt.date(year + (month == 11), (month + 1) % 12 + 1, 1)
    return dt.date(year, month + 1, min(day.day, (after - dt.timedelta(1)).day))


@pytest.fixture(scope="module")
def book():
    """Made-up loans with short, early, late, zero, negative and far too large payments; some loans need nothing."""
    draw = random.Random(5)
    loans, payments = [], []
    for client in range(40):
        start = dt.datetime(2023, draw.choice([1, 3, 5]), draw.choice([1, 15, 31]))
        term, due = draw.choice([1, 2, 5, 9]), draw.choice([0, -5, 7, 7, 10, 10, 10])
        loans.append((client % 7, f"L{client}", term * max(due, 1), start, term, due))
        for number in draw.sample(range(1, 12), draw.randint(0, 6)):
            paid_on = dt.datetime(2023, 1, 1) + dt.timedelta(draw.choice([20, 90, 91, 200, 400, draw.randint(1, 500)]))
            payments.append((client % 7, f"L{client}", number, paid_on, draw.choice([0, -3, 3, 7, 10, 21, 200])))
    return loans, payments


@pytest.fixture(scope="module")
def frames(spark, book):
    loans, payments = spark.createDataFrame(book[0], LOANS), spark.createDataFrame(book[1], PAYMENTS)
    terms = loans.select("client_id", "loan_name", "loan_start_date", "payment_numbers", "paid_amount")
    return loans, payments.join(terms, ["client_id", "loan_name"])


def test_allocation_rouble_by_rouble(frames, book):
    loans, payments = book
    expected = defaultdict(int)
    last_rouble = {}
    for client, name, _, _, term, due in loans:
        money = [
            (number, day) for _, number, day, amount in sorted((p[3], p[2], p[3], p[4]) for p in payments if p[:2] == (client, name))
            for _ in range(max(amount, 0))
        ]
        for i, (number, day) in enumerate(money[: term * max(due, 0)]):
            expected[client, name, number, i // due + 1, day] += 1
            if i % due == due - 1:
                last_rouble[client, name, i // due + 1] = number
    found = ledger.payment_allocation(frames[1]).collect()
    starts = {row[:2]: row[3].date() for row in loans}
    dues = {key: add_months(starts[key[:2]], key[3] - 1) for key in expected}
    assert sorted(map(tuple, found)) == sorted(
        (*key[:4], dues[key], amount, (key[4].date() - dues[key]).days, last_rouble.get((*key[:2], key[3])) == key[2])
        for key, amount in expected.items()
    )
    assert len(found) > 60


def test_rollforward_month_by_month(frames, book):
    loans, payments = book
    dates = [row[3].date() for row in (*loans, *payments)]
    month, balance, expected = min(dates).replace(day=1), 0, []
    while month <= max(dates):
        after = add_months(month, 1)
        issued = sum(row[2] for row in loans if month <= row[3].date() < after)
        repaid = sum(row[4] for row in payments if month <= row[3].date() < after)
        owed = [
            sum(due for i in range(term) if add_months(start.date(), i) < after)
            - sum(p[4] for p in payments if p[:2] == (client, name) and p[3].date() < after)
            for client, name, _, start, term, due in loans
        ]
        expected.append((month, balance, issued, repaid, balance + issued - repaid, sum(max(x, 0) for x in owed), sum(x > 0 for x in owed)))
        balance, month = balance + issued - repaid, after
    assert sorted(map(tuple, ledger.portfolio_rollforward(*frames).collect())) == expected


def test_nothing_lent(frames):
    loans, payments = (frame.limit(0) for frame in frames)
    assert ledger.portfolio_rollforward(loans, payments).count() == ledger.payment_allocation(payments).count() == 0


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_revisions_against_a_report_after_each_batch(spark, data):
    facts = jobs.facts(spark, data_dir(data)).checkpoint()
    expected, before = [], {}
    for batch in range(1, 6):
        after = {(r.period, r.loan_amount_bucket): tuple(r)[4:] for r in report.overdue_by_month_and_amount(facts.filter(F.col("batch") <= batch)).collect()}
        for cell, figures in after.items():
            if before.get(cell) != figures:
                old = before.get(cell, (None,) * 5)
                expected.append((batch, *cell, *(x for pair in zip(old[:3], figures[:3], strict=True) for x in pair)))
        before = after
    found = sorted(map(tuple, ledger.report_revisions(facts).collect()))
    assert found == sorted(expected)
    assert any(row[0] > 1 and row[3] is not None for row in found)


def test_last_corrections_count_in_the_restated_report(spark):
    # made-up records: the loan was corrected twice, once invalidly; the payment's last record is on time
    day = dt.datetime(2024, 3, 5)
    loans = spark.createDataFrame(
        [(1, "A", 40_000, 100, 1, None), (1, "A", 60_000, 90, 2, None), (1, "A", 900_000, 90, 3, "type")],
        "client_id long, loan_name string, loan_amount long, paid_amount long, batch int, reason string",
    )
    payments = spark.createDataFrame(
        [(1, "A", 1, day, day, 80, 1, None), (1, "A", 1, day, day, 90, 2, None)],
        "client_id long, loan_name string, payment_number int, payment_date timestamp_ntz, payment_fact_date timestamp_ntz,"
        " paid_fact_amount long, batch int, reason string",
    )
    first = ledger.latest_facts(loans.filter("batch = 1"), payments.filter("batch = 1"))
    both = ledger.restated_report(*(report.overdue_by_month_and_amount(x) for x in (first, ledger.latest_facts(loans, payments))))
    rows = {r.loan_amount_bucket: tuple(r)[2:] for r in both.collect()}
    assert [str(x) for x in rows["До 50 000"]] == ["1", "1", "100.00", "40000", "80"] + ["None"] * 5
    assert [str(x) for x in rows["До 100 000"]] == ["None"] * 5 + ["1", "0", "0.00", "60000", "0"]
