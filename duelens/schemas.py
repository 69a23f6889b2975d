"""Declared types, category labels and report constants of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Category labels the source system writes; a value is valid only when it is
# exactly one of these strings (case and blanks matter).
GENDER_LABELS = ("Мужчина", "Женщина")
EDUCATION_LABELS = ("Начальное", "Среднее", "Высшее", "Два высших")
JOB_TYPE_LABELS = ("Работает по найму", "ИП", "Самозанятый", "Безработный")
FAMILY_STATUS_LABELS = ("В браке", "Не в браке")

# Enumerated borrower columns and their labels.  region is free text.
DOMAINS = {
    "gender": GENDER_LABELS,
    "education": EDUCATION_LABELS,
    "job_type": JOB_TYPE_LABELS,
    "family_status": FAMILY_STATUS_LABELS,
}

# Loan-size buckets of the monthly report: (exclusive upper edge, label); the
# last label takes everything above the last edge.
AMOUNT_BUCKETS = (
    (50000, "До 50 000"),
    (100000, "До 100 000"),
    (500000, "До 500 000"),
)
TOP_BUCKET = "От 500 000"

ENTITY_FILES = {"clients": "borrowers", "loans": "credits", "payments": "repayments"}

BORROWER_COLUMNS = (
    "client_id",
    "fio",
    "passport",
    "gender",
    "birth_date",
    "education",
    "count_of_children",
    "job_type",
    "region",
    "family_status",
    "address",
    "phone",
    "income",
)
BORROWER_MANDATORY = (
    "client_id",
    "fio",
    "passport",
    "gender",
    "birth_date",
    "education",
    "job_type",
    "income",
)
CREDIT_COLUMNS = (
    "client_id",
    "loan_name",
    "loan_amount",
    "loan_start_date",
    "loan_end_date",
    "payment_numbers",
    "paid_amount",
)
REPAYMENT_COLUMNS = (
    "client_id",
    "loan_name",
    "payment_number",
    "payment_date",
    "payment_fact_date",
    "paid_fact_amount",
)
NOTICE_COLUMNS = (
    "notice_id",
    "client_id",
    "loan_name",
    "payment_number",
    "channel",
    "sent_ts",
    "outcome",
)

# Numeric columns that narrow on the way into the warehouse.
NARROWED = {
    "borrowers": {"count_of_children": "smallint", "income": "int"},
    "credits": {"loan_amount": "int", "payment_numbers": "smallint", "paid_amount": "int"},
    "repayments": {"payment_number": "smallint", "paid_fact_amount": "int"},
}

# Raw record schemas as delivered (one file per entity and batch).
BORROWERS_RAW = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("fio", T.StringType()),
        T.StructField("passport", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("education", T.StringType()),
        T.StructField("count_of_children", T.DoubleType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("family_status", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("income", T.LongType()),
        T.StructField("file_name", T.StringType()),
    ]
)
CREDITS_RAW = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("loan_name", T.StringType()),
        T.StructField("loan_amount", T.LongType()),
        T.StructField("loan_start_date", T.TimestampNTZType()),
        T.StructField("loan_end_date", T.TimestampNTZType()),
        T.StructField("payment_numbers", T.IntegerType()),
        T.StructField("paid_amount", T.LongType()),
        T.StructField("file_name", T.StringType()),
    ]
)
REPAYMENTS_RAW = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("loan_name", T.StringType()),
        T.StructField("payment_number", T.IntegerType()),
        T.StructField("payment_date", T.TimestampNTZType()),
        T.StructField("payment_fact_date", T.TimestampNTZType()),
        T.StructField("paid_fact_amount", T.LongType()),
        T.StructField("file_name", T.StringType()),
    ]
)
NOTICES_RAW = T.StructType(
    [
        T.StructField("notice_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("loan_name", T.StringType()),
        T.StructField("payment_number", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("sent_ts", T.TimestampNTZType()),
        T.StructField("outcome", T.StringType()),
    ]
)
RAW_SCHEMAS = {
    "borrowers": BORROWERS_RAW,
    "credits": CREDITS_RAW,
    "repayments": REPAYMENTS_RAW,
    "notices": NOTICES_RAW,
}

# Column order of the payment-grain data mart.
MART_COLUMNS = (
    "client_id",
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
    "loan_name",
    "loan_amount",
    "loan_start_date",
    "loan_end_date",
    "paid_amount",
    "payment_number",
    "payment_date",
    "payment_fact_date",
    "paid_fact_amount",
    "status",
)

REPORT_COLUMNS = (
    "period",
    "year",
    "month",
    "loan_amount_bucket",
    "total_loans",
    "total_overdue_loans",
    "pct_overdue_loans",
    "sum_issued_loans",
    "sum_overdue_payments",
)

REPORT_VIEW = "vw_overdue_by_month_and_amount"
