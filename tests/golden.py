"""A hand-made ten-payment portfolio (invented for the tests) and a second batch of changes."""

import datetime as dt

from duelens.schemas import BORROWERS_RAW, CREDITS_RAW, REPAYMENTS_RAW
from duelens.sources.tables import Deliveries

D = dt.date
T = dt.datetime
END = T(2023, 3, 15)


def client(k, gender, birth, education, children, job, region, family, address, batch=1, income=50000):
    return (k, f"Client {k}", f"00 00 00000{k}", gender, birth, education, children, job, region, family,
            address, f"+7000000000{k}", income, f"part_{batch}/clients_{batch}.json")


CLIENTS = [
    client(1, "Мужчина", D(1990, 6, 15), "Высшее", 0.0, "Работает по найму", "Москва", "В браке", "a1"),
    client(2, "Женщина", D(2000, 1, 10), "Среднее", None, "Безработный", None, "Не в браке", None),
    client(3, "Мужчина", D(1993, 3, 20), "Среднее", 3.0, "ИП", "Казань", "Не в браке", "a3"),
    client(4, "Женщина", D(1960, 1, 1), "Два высших", 2.0, "Самозанятый", "Новосибирск", "В браке", "a4"),
]


def loan(c, name, amount, start, n, paid, batch=1):
    return (c, name, amount, start, END, n, paid, f"part_{batch}/loans_{batch}.json")


LOANS = [
    loan(1, "AAA-00001", 49999, T(2023, 1, 31), 3, 16666),
    loan(1, "BBB-00002", 50000, T(2023, 2, 10), 2, 25000),
    loan(2, "CCC-00003", 100001, T(2023, 2, 15), 2, 50000),
    loan(2, "AAA-00001", 99999, T(2023, 2, 20), 2, 50000),
    loan(3, "DDD-00004", 500000, T(2023, 3, 1), 1, 500000),
]


def pay(c, name, n, due, fact, amount, batch=1):
    return (c, name, n, due, fact, amount, f"part_{batch}/payments_{batch}.json")


PAYMENTS = [
    pay(1, "AAA-00001", 1, T(2023, 1, 31), T(2023, 1, 31), 16666),
    pay(1, "AAA-00001", 2, T(2023, 2, 28), T(2023, 3, 2), 16666),
    pay(1, "AAA-00001", 3, T(2023, 3, 31), T(2023, 3, 20), 16666),
    pay(1, "BBB-00002", 1, T(2023, 2, 10), T(2023, 2, 1), 24999),
    pay(1, "BBB-00002", 2, T(2023, 3, 10), T(2023, 3, 10), 26000),
    pay(2, "CCC-00003", 1, T(2023, 2, 15), T(2023, 2, 15), 0),
    pay(2, "CCC-00003", 2, T(2023, 3, 15), T(2023, 3, 20), 40000),
    pay(2, "AAA-00001", 1, T(2023, 2, 20), T(2023, 2, 20), 50000),
    pay(2, "AAA-00001", 2, T(2023, 3, 20), T(2023, 3, 19), 50000),
    pay(3, "DDD-00004", 1, T(2023, 3, 1), T(2023, 2, 25), 500000),
]
STATUS = [False, True, False, True, False, True, True, False, False, False]

# second batch: an income change, a resent loan with another amount, a resent
# payment now on time (both ignored) and one new late payment
CHANGES_CLIENTS = [client(1, "Мужчина", D(1990, 6, 15), "Высшее", 0.0, "Работает по найму", "Москва", "В браке", "a1",
                          batch=2, income=90000)]
CHANGES_LOANS = [loan(1, "BBB-00002", 70000, T(2023, 2, 10), 2, 35000, batch=2)]
CHANGES_PAYMENTS = [
    pay(1, "AAA-00001", 2, T(2023, 2, 28), T(2023, 2, 28), 16666, batch=2),
    pay(1, "BBB-00002", 3, T(2023, 3, 25), T(2023, 3, 26), 25000, batch=2),
]

REPORT = [
    (D(2023, 1, 1), "До 50 000", 1, 0, "0.00", 49999, 0),
    (D(2023, 2, 1), "До 100 000", 2, 1, "50.00", 149999, 24999),
    (D(2023, 2, 1), "До 50 000", 1, 1, "100.00", 49999, 16666),
    (D(2023, 2, 1), "До 500 000", 1, 1, "100.00", 100001, 0),
    (D(2023, 3, 1), "До 100 000", 2, 0, "0.00", 149999, 0),
    (D(2023, 3, 1), "До 50 000", 1, 0, "0.00", 49999, 0),
    (D(2023, 3, 1), "До 500 000", 1, 1, "100.00", 100001, 40000),
    (D(2023, 3, 1), "От 500 000", 1, 0, "0.00", 500000, 0),
]


def deliveries(spark, with_changes=False):
    c, lo, p = list(CLIENTS), list(LOANS), list(PAYMENTS)
    if with_changes:
        c += CHANGES_CLIENTS
        lo += CHANGES_LOANS
        p += CHANGES_PAYMENTS
    return Deliveries(
        spark.createDataFrame(c, BORROWERS_RAW),
        spark.createDataFrame(lo, CREDITS_RAW),
        spark.createDataFrame(p, REPAYMENTS_RAW),
    )
