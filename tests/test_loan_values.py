"""Expected rows of loan and report jobs over a few made-up loans and payments."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from duelens.plans import credit, notices, report

LOANS = "client_id long, loan_name string, loan_amount int, loan_start_date timestamp_ntz, loan_end_date timestamp_ntz, payment_numbers smallint, paid_amount int"
PAYMENTS = "client_id long, loan_name string, payment_number smallint, payment_fact_date timestamp_ntz, paid_fact_amount int"
MART = "client_id long, loan_name string, loan_amount int, payment_number smallint, payment_date timestamp_ntz, paid_fact_amount int, status boolean"


def day(month: int, number: int) -> dt.datetime:
    return dt.datetime(2024, month, number)


@pytest.fixture(scope="module")
def loans(spark):
    return spark.createDataFrame([(1, "A", 301, day(1, 31), day(3, 31), 3, 100)], LOANS)


@pytest.fixture(scope="module")
def payments(spark):
    # the second instalment was never paid, and the fifth is outside the term
    rows = [(1, "A", 1, day(2, 1), 100), (1, "A", 3, day(3, 20), 100), (1, "A", 5, day(3, 21), 7)]
    return spark.createDataFrame(rows, PAYMENTS)


@pytest.fixture(scope="module")
def mart(spark):
    rows = [
        (1, "A", 60_000, 1, day(1, 5), 10, False), (1, "A", 60_000, 2, day(1, 31), 20, True),
        (1, "A", 60_000, 3, day(2, 28), 30, False), (1, "B", 60_000, 1, day(1, 9), 40, False),
    ]
    return spark.createDataFrame(rows, MART)


def test_overdue_on_a_day(loans, payments):
    assert [tuple(r) for r in credit.overdue_as_of(loans, payments, dt.date(2024, 3, 15)).collect()] == [
        (1, "A", 2, 1, 100, dt.date(2024, 2, 29), 15, True)
    ]
    # paid a day later, so still open on its due date
    assert [tuple(r) for r in credit.overdue_as_of(loans, payments, dt.date(2024, 1, 31)).collect()] == [
        (1, "A", 1, 1, 100, dt.date(2024, 1, 31), 0, True)
    ]


def test_missing_instalments(loans, payments):
    found = credit.missing_instalments(loans, payments, dt.date(2024, 4, 1)).collect()
    assert [tuple(r) for r in found] == [(1, "A", 2, dt.date(2024, 2, 29), 100, 32)]


def test_reconciliation(loans, payments):
    found = credit.loan_reconciliation(loans, payments).collect()
    assert [tuple(r) for r in found] == [(1, "A", 3, 2, 1, 1, 300, -1, 207, dt.date(2024, 3, 31), False)]


def test_months_with_a_flagged_payment(mart):
    january = dt.date(2024, 1, 1)
    assert [tuple(r) for r in report.overdue_loan_months(mart).collect()] == [(1, "A", january, 60_000, "До 100 000")]
    rows = report.rows_in_overdue_months(mart).collect()
    assert sorted((r.loan_name, r.payment_number, r.period, r.status) for r in rows) == [("A", 1, january, False), ("A", 2, january, True)]
    active = {r.period: (r.total_loans, r.total_clients, r.sum_issued_loans) for r in report.monthly_active(mart).collect()}
    assert active == {january: (2, 1, 180_000), dt.date(2024, 2, 1): (1, 1, 60_000)}


def test_trend_sums_before_it_divides(spark):
    rows = [(dt.date(2024, 1, 1), "До 50 000", 7, 1), (dt.date(2024, 1, 1), "До 100 000", 1, 1)]
    monthly = spark.createDataFrame(rows, "period date, loan_amount_bucket string, total_loans long, total_overdue_loans long")
    assert [tuple(r) for r in report.overdue_trend(monthly).collect()] == [(dt.date(2024, 1, 1), 8, 2, Decimal("25.00"))]
    assert report.overdue_trend(monthly, from_month="2024-02-01").count() == 0


def test_roll_rates(loans, payments):
    # due on 31 January (paid a day later), 29 February (never) and 31 March (paid early)
    found = sorted(tuple(r) for r in credit.delinquency_roll_rates(loans, payments, dt.date(2024, 6, 29)).collect())
    whole = Decimal("100.00")
    assert found == [
        (dt.date(2024, 2, 1), "current", "current", 1, whole),
        (dt.date(2024, 3, 1), "current", "31-60", 1, whole),
        (dt.date(2024, 4, 1), "31-60", "61-90", 1, whole),
        (dt.date(2024, 5, 1), "61-90", "90+", 1, whole),
    ]
    assert credit.delinquency_roll_rates(loans, payments, dt.date(2024, 1, 31)).count() == 0


def test_response_to_notices(spark):
    # all but payment 3 are flagged; 4 and 7 have no next one
    flags = {1: True, 2: True, 3: False, 4: True, 6: True, 7: True}
    paid = spark.createDataFrame(
        [(1, "A", n, day(n, 10), flag) for n, flag in flags.items()],
        "client_id long, loan_name string, payment_number smallint, payment_date timestamp_ntz, status boolean",
    )
    log = spark.createDataFrame(
        [
            (5, 1, "A", 1, "sms", day(1, 20), "delivered"), (4, 1, "A", 1, "email", day(1, 20), "delivered"),
            (4, 1, "A", 1, "email", day(1, 20), "delivered"), (1, 1, "A", 1, "call", day(1, 15), "failed"),
            (6, 1, "A", 2, "sms", day(3, 10), "delivered"), (7, 1, "A", 6, None, day(6, 20), "delivered"),
        ],
        "notice_id long, client_id long, loan_name string, payment_number int, channel string, sent_ts timestamp_ntz, outcome string",
    )
    assert sorted((tuple(r) for r in notices.notice_response(log, paid).collect()), key=str) == [
        (False, None, 1, 0, Decimal("0.00")), (True, "email", 1, 1, Decimal("100.00")), (True, None, 1, 1, Decimal("100.00")),
    ]
