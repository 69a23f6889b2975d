"""The hand-made portfolio: flags, report, cards, scorecard, changes."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from duelens.operators.acceptance import load_portfolio
from duelens.plans import credit, dashboard, report
from tests import golden


def test_flags_and_report(spark):
    p = load_portfolio(golden.deliveries(spark))
    pays = {(r.client_id, r.loan_name, r.payment_number): r.status for r in p.core_repayments().collect()}
    want = {(c, n, k): s for (c, n, k, *_), s in zip(golden.PAYMENTS, golden.STATUS)}
    assert pays == want
    got = [
        (r.period, r.loan_amount_bucket, r.total_loans, r.total_overdue_loans, str(r.pct_overdue_loans),
         r.sum_issued_loans, r.sum_overdue_payments)
        for r in report.overdue_by_month_and_amount(p.mart()).collect()
    ]
    assert got == golden.REPORT


def test_cards(spark):
    mart = load_portfolio(golden.deliveries(spark)).mart()
    assert dashboard.kpi_loan_count(mart).first()[0] == 5
    assert dashboard.kpi_overdue_loan_count(mart).first()[0] == 3
    assert dashboard.kpi_loan_amount(mart).first()[0] == 799999
    amounts = dashboard.kpi_overdue_amount(mart).first()
    assert (amounts.paid_on_overdue, amounts.shortfall, amounts.overdue_payments) == (81665, 60001, 4)
    narrowed = dashboard.kpi_loan_count(mart, "2023-03-01", "2023-03-31", ["До 100 000"]).first()[0]
    assert narrowed == 2
    empty = dashboard.kpi_overdue_amount(mart, "2030-01-01", "2030-12-31").first()
    assert (empty.paid_on_overdue, empty.shortfall, empty.overdue_payments) == (0, 0, 0)


def test_scorecard(spark):
    p = load_portfolio(golden.deliveries(spark))
    borrowers = p.core_borrowers()
    as_of = dt.date(2023, 3, 15)
    ages = {r.client_id: (r.age, r.calendar_age) for r in credit.client_age(borrowers, as_of).collect()}
    assert ages[2] == (23, 23) and ages[3] == (30, 29)
    risks = {r.client_id: r.risk for r in credit.risk_score(borrowers, as_of).collect()}
    assert risks == {1: Decimal("0.22"), 2: Decimal("0.48"), 3: Decimal("0.30"), 4: Decimal("0.28")}
    high = [r.client_id for r in credit.high_risk_clients(borrowers, as_of).collect()]
    assert high == [2]


def test_scorecard_out_of_table_values(spark):
    rows = [(1, dt.date(2006, 1, 1), 0), (2, dt.date(1940, 1, 1), 0), (3, dt.date(1990, 1, 1), 5)]
    df = spark.createDataFrame(rows, "client_id long, birth_date date, count_of_children smallint").select(
        "client_id", F.lit("x").alias("fio"), F.lit("p").alias("passport"), F.lit("Мужчина").alias("gender"),
        "birth_date", F.lit("Высшее").alias("education"), "count_of_children",
        F.lit("ИП").alias("job_type"), F.lit(None).cast("string").alias("region"),
        F.lit("В браке").alias("family_status"), F.lit("a").alias("address"), F.lit("p").alias("phone"),
        F.lit(1).alias("income"))
    got = {r.client_id: r.risk for r in credit.risk_score(df, dt.date(2023, 3, 15)).collect()}
    assert got == {1: None, 2: None, 3: None}


def test_second_batch_changes(spark):
    p = load_portfolio(golden.deliveries(spark, with_changes=True))
    core = {r.client_id: r.income for r in p.core_borrowers().collect()}
    assert core[1] == 90000
    loans = {(r.client_id, r.loan_name): r.loan_amount for r in p.core_credits().collect()}
    assert loans[(1, "BBB-00002")] == 50000
    pays = {(r.client_id, r.loan_name, r.payment_number): r for r in p.core_repayments().collect()}
    assert pays[(1, "AAA-00001", 2)].status is True
    assert pays[(1, "BBB-00002", 3)].status is True
    mart = {(r.client_id, r.loan_name, r.payment_number): r.income for r in p.mart().collect()}
    assert mart[(1, "AAA-00001", 1)] == 50000 and mart[(1, "BBB-00002", 3)] == 90000
    march = [r for r in report.overdue_by_month_and_amount(p.mart()).collect()
             if r.period == dt.date(2023, 3, 1) and r.loan_amount_bucket == "До 100 000"][0]
    assert (march.total_loans, march.total_overdue_loans, str(march.pct_overdue_loans),
            march.sum_issued_loans, march.sum_overdue_payments) == (2, 1, "50.00", 199999, 25000)


def test_terms_and_schedule(spark):
    loans = spark.createDataFrame(
        [(1, "X", 10001, dt.datetime(2023, 1, 31), dt.datetime(2023, 2, 1), 2, 5000)],
        "client_id long, loan_name string, loan_amount int, loan_start_date timestamp_ntz, "
        "loan_end_date timestamp_ntz, payment_numbers smallint, paid_amount int",
    )
    t = credit.loan_terms(loans).first()
    assert (t.term, t.instalment, t.matches) == (2, 5000, True)
    three = loans.withColumn("payment_numbers", F.lit(3).cast("smallint"))
    dues = [r.due_date for r in credit.payment_schedule(three).orderBy("payment_number").collect()]
    assert dues == [dt.date(2023, 1, 31), dt.date(2023, 2, 28), dt.date(2023, 3, 31)]
    none = loans.withColumn("payment_numbers", F.lit(0).cast("smallint"))
    assert credit.payment_schedule(none).count() == 0


def test_percentages(spark):
    df = spark.createDataFrame([(23, 160), (1, 32), (0, 5), (1, 0)], "a long, b long")
    from duelens.functions.columns import share_pct

    got = [r[0] for r in df.select(share_pct("a", "b")).collect()]
    assert got == [Decimal("14.38"), Decimal("3.13"), Decimal("0.00"), None]
