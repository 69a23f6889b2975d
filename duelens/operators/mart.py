"""The payment-grain data mart.

Each accepted payment is joined to its loan and to the borrower record that
was in force when the payment was accepted (the borrower's accepted record of
the highest batch not above the payment's), so later borrower changes never
reach an existing mart row.

A borrower can hold a large share of all payments, so the borrower record is
attached at loan grain first: every loan gets one row per batch from its
acceptance on (bounded by the number of batches, and no larger than the
cumulative loan deliveries) carrying the borrower record in force then.  The
payments -- the big side -- then join on (client_id, loan_name, batch), a
fine-grained key with no hot value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelens.operators.acceptance import borrowers_by_batch
from duelens.schemas import MART_COLUMNS

MART_BORROWER_COLUMNS = [
    "fio",
    "passport",
    "gender",
    "birth_date",
    "education",
    "count_of_children",
    "job_type",
    "region",
    "family_status",
    "income",
]


def build_mart(payments: DataFrame, loans: DataFrame, borrower_history: DataFrame, last_batch) -> DataFrame:
    """Mart rows for accepted payments (with their loan columns and `batch`);
    `loans` are the accepted loans with the batch that accepted them."""
    in_force = borrowers_by_batch(borrower_history, last_batch).select(
        "client_id", F.col("as_of_batch").alias("batch"), *MART_BORROWER_COLUMNS
    )
    upto = F.greatest(F.lit(last_batch).cast("int"), F.col("batch"))
    loan_batches = loans.select(
        "client_id", "loan_name", F.explode(F.sequence(F.col("batch"), upto)).alias("batch")
    )
    loan_borrower = loan_batches.join(in_force, ["client_id", "batch"])
    return payments.join(loan_borrower, ["client_id", "loan_name", "batch"]).select(*MART_COLUMNS, "batch")
