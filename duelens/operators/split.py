"""Cutting a portfolio into cumulative parts by loan start date.

Loans are ranked by (loan_start_date, client_id, loan_name).  With n loans
and P parts, step = n div P + 1 and part i holds the loans of rank <= i*step
(so 10 loans in 5 parts give 3, 6, 9, 10, 10).  A loan first appears in part
(rank - 1) div step + 1 and stays in every later part; its payments follow
it, and a borrower appears from the first part holding one of its loans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelens.functions.columns import idiv
from duelens.operators.ranking import global_rank

LOAN_ORDER = ["loan_start_date", "client_id", "loan_name"]


def earliest_loans(loans: DataFrame, k: int) -> DataFrame:
    """The first k loans by start date (ties: client_id, then loan_name as
    binary text), numbered 1..k.  The limit is the feature."""
    top = loans.select("client_id", "loan_name", "loan_start_date", "loan_amount").orderBy(*LOAN_ORDER).limit(k)
    return global_rank(top, LOAN_ORDER).select("rank", "client_id", "loan_name", "loan_start_date", "loan_amount")


def loan_first_parts(loans: DataFrame, parts: int) -> DataFrame:
    """Each loan's rank and the first part that holds it."""
    ranked = global_rank(loans, LOAN_ORDER)
    n = ranked.agg(F.count(F.lit(1))).first()[0]
    step = n // parts + 1
    return ranked.withColumn("first_part", (idiv(F.col("rank") - 1, F.lit(step)) + 1).cast("int"))


def split_into_batches(borrowers: DataFrame, loans: DataFrame, payments: DataFrame, parts: int = 5) -> dict[str, DataFrame]:
    """The records of every part: {'clients', 'loans', 'payments'} frames with
    a `part` column; each loan, payment and borrower repeats in every part
    from its first one on."""
    firsts = loan_first_parts(loans, parts)
    every = F.explode(F.sequence(F.col("first_part"), F.lit(parts)))
    loan_parts = firsts.withColumn("part", every).drop("rank")
    pay_parts = payments.join(firsts.select("client_id", "loan_name", "first_part"), ["client_id", "loan_name"]).withColumn(
        "part", every
    )
    client_first = firsts.groupBy("client_id").agg(F.min("first_part").alias("first_part"))
    client_parts = borrowers.join(client_first, "client_id").withColumn("part", every)
    return {"clients": client_parts, "loans": loan_parts, "payments": pay_parts}


def write_parts(parts: dict[str, DataFrame], root: str, count: int) -> None:
    """Write part i as record files part_i/clients_i.json, loans_i.json and
    payments_i.json (JSON Lines, explicit nulls, ISO dates).  The last part
    holds every record, so it is computed once and the others are cut from it.
    Parts repeat each other's records, so their files are compressed."""
    from duelens.sources.json_records import write_json_records

    for entity, df in parts.items():
        whole = df.filter(F.col("part") == count).drop("part").checkpoint()
        for i in range(1, count + 1):
            rows = whole.filter(F.col("first_part") <= i).drop("first_part")
            write_json_records(rows, os.path.join(root, f"part_{i}", f"{entity}_{i}.json"), compression="gzip")
