"""The record-level checks stated in plain SQL (DuckDB dialect) over the
delivered tables registered as views `borrowers`, `credits`, `repayments`.
They define the same results as the DataFrame checks in `checks` and serve
as an independent statement of them."""

from __future__ import annotations

from duelens.schemas import BORROWER_MANDATORY, CREDIT_COLUMNS, DOMAINS, REPAYMENT_COLUMNS

_BATCH = r"TRY_CAST(NULLIF(regexp_extract(file_name, '_(\d+)\.json$', 1), '') AS INTEGER)"
_KEYS = {
    "borrowers": "passport",
    "credits": "loan_name",
    "repayments": "concat_ws('#', loan_name, CAST(payment_number AS VARCHAR))",
}
_MANDATORY = {"borrowers": BORROWER_MANDATORY, "credits": CREDIT_COLUMNS, "repayments": REPAYMENT_COLUMNS}


def _quote(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


# Records missing a mandatory value: one row per (table, file, client, key, column).
CHECK_NOT_NULL_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, file_name, client_id, {_KEYS[t]} AS record_key, '{c}' AS column_name "
    f"FROM {t} WHERE {c} IS NULL"
    for t, cols in _MANDATORY.items()
    for c in cols
) + "\n)"

# Category values that are not exactly one of their labels (nulls pass).
CHECK_DOMAIN_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT file_name, client_id, '{c}' AS column_name, {c} AS bad_value FROM borrowers "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(_quote(v) for v in labels)})"
    for c, labels in DOMAINS.items()
) + "\n)"

# Key values held by two or more distinct records of one batch file.
CHECK_UNIQUE_SQL = """
WITH b AS (SELECT DISTINCT * FROM borrowers),
     c AS (SELECT DISTINCT * FROM credits),
     r AS (SELECT DISTINCT * FROM repayments)
SELECT file_name, 'client_id' AS key_name, CAST(client_id AS VARCHAR) AS key_value, count(*) AS distinct_records
FROM b GROUP BY file_name, client_id HAVING count(*) > 1
UNION ALL
SELECT file_name, 'passport', passport, count(*) FROM b GROUP BY file_name, passport HAVING count(*) > 1
UNION ALL
SELECT file_name, 'loan', concat_ws('#', CAST(client_id AS VARCHAR), loan_name), count(*)
FROM c GROUP BY file_name, client_id, loan_name HAVING count(*) > 1
UNION ALL
SELECT file_name, 'payment', concat_ws('#', CAST(client_id AS VARCHAR), loan_name, CAST(payment_number AS VARCHAR)), count(*)
FROM r GROUP BY file_name, client_id, loan_name, payment_number HAVING count(*) > 1
"""

# Loans without a borrower, payments without a loan or borrower, delivered in the same or an earlier batch.
CHECK_FOREIGN_KEY_SQL = f"""
WITH b AS (SELECT client_id, min({_BATCH}) AS client_first FROM borrowers GROUP BY client_id),
     c AS (SELECT *, {_BATCH} AS batch FROM credits),
     r AS (SELECT *, {_BATCH} AS batch FROM repayments),
     lf AS (SELECT client_id, loan_name, min(batch) AS loan_first FROM c GROUP BY client_id, loan_name)
SELECT DISTINCT 'credits' AS table_name, c.file_name, c.client_id, c.loan_name,
       CAST(NULL AS INTEGER) AS payment_number, 'client' AS missing
FROM c LEFT JOIN b ON b.client_id = c.client_id
WHERE b.client_first IS NULL OR b.client_first > c.batch
UNION ALL
SELECT DISTINCT 'repayments', r.file_name, r.client_id, r.loan_name, r.payment_number,
       CASE WHEN lf.loan_first IS NULL OR lf.loan_first > r.batch THEN 'loan' ELSE 'client' END
FROM r
LEFT JOIN lf ON lf.client_id = r.client_id AND lf.loan_name = r.loan_name
LEFT JOIN b ON b.client_id = r.client_id
WHERE lf.loan_first IS NULL OR lf.loan_first > r.batch OR b.client_first IS NULL OR b.client_first > r.batch
"""

_NARROW = {
    "borrowers": {"count_of_children": (-32768, 32767), "income": (-2147483648, 2147483647)},
    "credits": {"loan_amount": (-2147483648, 2147483647), "payment_numbers": (-32768, 32767),
                "paid_amount": (-2147483648, 2147483647)},
    "repayments": {"payment_number": (-32768, 32767), "paid_fact_amount": (-2147483648, 2147483647)},
}

# Values that do not fit the declared narrower whole-number types.
CONFORM_SCHEMA_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, file_name, client_id, '{c}' AS column_name, "
    f"CASE WHEN CAST({c} AS DOUBLE) = floor(CAST({c} AS DOUBLE)) THEN CAST(CAST({c} AS HUGEINT) AS VARCHAR) "
    f"ELSE CAST({c} AS VARCHAR) END AS raw_value FROM {t} "
    f"WHERE {c} IS NOT NULL AND NOT (CAST({c} AS DOUBLE) = floor(CAST({c} AS DOUBLE)) "
    f"AND CAST({c} AS DOUBLE) BETWEEN {lo} AND {hi})"
    for t, cols in _NARROW.items()
    for c, (lo, hi) in cols.items()
) + "\n)"

# Passports delivered for several borrower ids, and ids with several passports.
DUPLICATE_PASSPORTS_SQL = f"""
WITH r AS (SELECT client_id, passport, file_name, {_BATCH} AS batch FROM borrowers
           WHERE client_id IS NOT NULL AND passport IS NOT NULL),
pairs AS (
    SELECT client_id, passport, min(batch) AS first_batch FROM r GROUP BY client_id, passport
),
firsts AS (
    SELECT p.client_id, p.passport, p.first_batch, min(r.file_name) AS first_file
    FROM pairs p JOIN r ON r.client_id = p.client_id AND r.passport = p.passport AND r.batch = p.first_batch
    GROUP BY p.client_id, p.passport, p.first_batch
),
by_passport AS (
    SELECT passport AS value, count(*) OVER (PARTITION BY passport) AS holders, first_file,
           row_number() OVER (PARTITION BY passport ORDER BY first_batch, first_file, client_id) AS rn
    FROM firsts
),
by_client AS (
    SELECT CAST(client_id AS VARCHAR) AS value, count(*) OVER (PARTITION BY client_id) AS holders, first_file,
           row_number() OVER (PARTITION BY client_id ORDER BY first_batch, first_file, passport) AS rn
    FROM firsts
)
SELECT 'passport' AS kind, value, holders, first_file FROM by_passport WHERE holders > 1 AND rn = 2
UNION ALL
SELECT 'client', value, holders, first_file FROM by_client WHERE holders > 1 AND rn = 2
"""

# Delivered batches with the entity files each has.
DISCOVER_BATCHES_SQL = f"""
WITH b AS (SELECT DISTINCT {_BATCH} AS batch FROM borrowers),
     c AS (SELECT DISTINCT {_BATCH} AS batch FROM credits),
     r AS (SELECT DISTINCT {_BATCH} AS batch FROM repayments),
     allb AS (SELECT batch FROM b UNION SELECT batch FROM c UNION SELECT batch FROM r)
SELECT a.batch,
       b.batch IS NOT NULL AS has_clients,
       c.batch IS NOT NULL AS has_loans,
       r.batch IS NOT NULL AS has_payments,
       b.batch IS NOT NULL AND c.batch IS NOT NULL AND r.batch IS NOT NULL AS complete
FROM allb a
LEFT JOIN b ON b.batch = a.batch LEFT JOIN c ON c.batch = a.batch LEFT JOIN r ON r.batch = a.batch
WHERE a.batch IS NOT NULL
ORDER BY a.batch
"""

# Highest batch number among borrower file names clients_<digits>.json.
LAST_LOADED_BATCH_SQL = r"""
SELECT max(TRY_CAST(NULLIF(regexp_extract(file_name, 'clients_(\d+)\.json', 1), '') AS INTEGER)) AS last_batch
FROM borrowers
"""
