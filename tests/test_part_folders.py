"""Batches from JSON part folders, checks of every file, and the warehouse before its first load."""

from __future__ import annotations

import json
import os

import pytest

from duelens.plans.dashboard import kpi_loan_count
from duelens.sources.tables import read_deliveries
from duelens.warehouse import Warehouse
from tests.conftest import data_dir

# made-up payment records
RECORDS = [
    {"client_id": 1, "loan_name": "ABC-1", "payment_number": 1, "payment_date": "2024-01-31", "payment_fact_date": None, "paid_fact_amount": 5},
    {"paid_fact_amount": 6, "client_id": 2, "loan_name": "é\n\"", "payment_number": 2, "payment_date": "2024-02-29", "payment_fact_date": "2024-03-01"},
]


def write(folder: str, text: str) -> str:
    os.makedirs(f"{folder}/part_1")
    with open(f"{folder}/part_1/payments_1.json", "w", encoding="utf-8") as file:
        file.write(text)
    return f"{folder}/part_*/payments_*.json"


def test_one_file_without_a_column_is_an_error(spark, scratch):
    for table in ("borrowers", "credits", "repayments"):
        rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet")).limit(5)
        rows.write.parquet(f"{scratch}/{table}.parquet")
        if table == "borrowers":
            rows.drop("phone").write.mode("append").parquet(f"{scratch}/{table}.parquet")
    with pytest.raises(ValueError, match="phone|missing"):
        read_deliveries(spark, scratch, every_file=True)
