"""Data-quality checks over the delivered records and the warehouse.

Each check returns the violating rows instead of failing, so a monitoring job
can store them and a load can quarantine them.  All checks are single-pass
projections or aggregations over the records; none collects rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duelens.functions.columns import text_of, whole_in_range
from duelens.operators.acceptance import (
    LOAN_KEY,
    PAYMENT_KEY,
    BorrowerAcceptance,
    LoanAcceptance,
    PaymentAcceptance,
    borrowers_by_batch,
    with_batch,
)
from duelens.operators.validation import MANDATORY
from duelens.schemas import (
    BORROWER_COLUMNS,
    CREDIT_COLUMNS,
    DOMAINS,
    NARROWED,
    REPAYMENT_COLUMNS,
)

TABLE_COLUMNS = {"borrowers": BORROWER_COLUMNS, "credits": CREDIT_COLUMNS, "repayments": REPAYMENT_COLUMNS}
REASON_ORDER = ("not_null", "domain", "type", "conflict", "orphan")


def record_key(table: str) -> Column:
    """Text naming a record inside its borrower: passport, loan_name, or
    loan_name and payment_number joined by '#'."""
    if table == "borrowers":
        return F.col("passport")
    if table == "credits":
        return F.col("loan_name")
    return F.concat_ws("#", F.col("loan_name"), F.col("payment_number").cast("string"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _explode_flags(df: DataFrame, flags: dict[str, Column], name: str = "column_name") -> DataFrame:
    """One row per (record, flag name) whose flag is true."""
    arr = F.array(*[F.when(cond, F.lit(n)) for n, cond in flags.items()])
    return df.withColumn(name, F.explode(F.filter(arr, lambda x: x.isNotNull())))


# --------------------------------------------------------------------------- record checks


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Records missing a mandatory value; every mandatory column in one pass."""
    out = []
    for table, df in tables.items():
        flags = {c: F.col(c).isNull() for c in MANDATORY[table]}
        rows = _explode_flags(df, flags).select(
            F.lit(table).alias("table_name"),
            "file_name",
            "client_id",
            record_key(table).alias("record_key"),
            "column_name",
        )
        out.append(rows)
    return _union(out).distinct()


def check_domain(borrowers: DataFrame) -> DataFrame:
    """Non-null category values that are not exactly one of their labels."""
    flags = {c: F.col(c).isNotNull() & ~F.col(c).isin(*labels) for c, labels in DOMAINS.items()}
    rows = _explode_flags(borrowers, flags)
    bad = F.coalesce(*[F.when(F.col("column_name") == c, F.col(c)) for c in DOMAINS])
    return rows.select("file_name", "client_id", "column_name", bad.alias("bad_value")).distinct()


def conform_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """Values that do not fit the warehouse's declared narrower numeric types."""
    out = []
    for table, df in tables.items():
        casts = NARROWED[table]
        flags = {c: F.col(c).isNotNull() & ~whole_in_range(c, t) for c, t in casts.items()}
        rows = _explode_flags(df, flags)

        def shortest(c: str) -> Column:
            v = F.col(c)
            if dict(df.dtypes)[c] in ("double", "float"):
                whole = v == F.floor(v)
                return F.when(whole & (F.abs(v) < F.lit(1e18)), v.cast("decimal(38,0)").cast("string")).otherwise(
                    v.cast("string")
                )
            return v.cast("string")

        raw = F.coalesce(*[F.when(F.col("column_name") == c, shortest(c)) for c in casts])
        out.append(
            rows.select(
                F.lit(table).alias("table_name"), "file_name", "client_id", "column_name", raw.alias("raw_value")
            )
        )
    return _union(out).distinct()


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more distinct records of one batch file."""
    keys = {
        "borrowers": {"client_id": ["client_id"], "passport": ["passport"]},
        "credits": {"loan": LOAN_KEY},
        "repayments": {"payment": PAYMENT_KEY},
    }
    out = []
    for table, df in tables.items():
        distinct = df.select(*TABLE_COLUMNS[table], "file_name").distinct()
        for key_name, cols in keys[table].items():
            value = F.concat_ws("#", *[F.col(c).cast("string") for c in cols])
            out.append(
                distinct.groupBy("file_name", value.alias("key_value"))
                .agg(F.count(F.lit(1)).alias("distinct_records"))
                .filter("distinct_records > 1")
                .select("file_name", F.lit(key_name).alias("key_name"), "key_value", "distinct_records")
            )
    return _union(out)


def check_foreign_key(borrowers: DataFrame, credits: DataFrame, repayments: DataFrame) -> DataFrame:
    """Loans without a delivered borrower, payments without a delivered loan or
    borrower, in the same or an earlier batch (validity of parents ignored).

    Payments are checked against a loan-level table that already carries the
    borrower's first batch, so the big table joins on the fine-grained loan
    key only."""
    client_first = with_batch(borrowers).groupBy("client_id").agg(F.min("batch").alias("client_first"))
    loans = with_batch(credits)
    loan_first = (
        loans.groupBy(*LOAN_KEY)
        .agg(F.min("batch").alias("loan_first"))
        .join(client_first, "client_id", "left")
    )
    credit_orphans = (
        loans.join(client_first, "client_id", "left")
        .filter(F.col("client_first").isNull() | (F.col("client_first") > F.col("batch")))
        .select(
            F.lit("credits").alias("table_name"),
            "file_name",
            "client_id",
            "loan_name",
            F.lit(None).cast("int").alias("payment_number"),
            F.lit("client").alias("missing"),
        )
    )
    pays = with_batch(repayments).join(loan_first, LOAN_KEY, "left")
    no_loan = F.col("loan_first").isNull() | (F.col("loan_first") > F.col("batch"))
    no_client = F.col("client_first").isNull() | (F.col("client_first") > F.col("batch"))
    pay_orphans = pays.filter(no_loan | no_client).select(
        F.lit("repayments").alias("table_name"),
        "file_name",
        "client_id",
        "loan_name",
        F.col("payment_number").cast("int").alias("payment_number"),
        F.when(no_loan, F.lit("loan")).otherwise(F.lit("client")).alias("missing"),
    )
    return credit_orphans.unionByName(pay_orphans).distinct()


# --------------------------------------------------------------------------- refusals


def quarantine_bad_records(
    borrowers: BorrowerAcceptance, loans: LoanAcceptance, payments: PaymentAcceptance
) -> DataFrame:
    """Every refused record with the first reason that applies, in the order
    not_null, domain, type, conflict, orphan.  Records of a key accepted in
    an earlier batch are ignored rather than refused."""
    parts = [
        ("borrowers", borrowers.records.filter(F.col("reason").isNotNull())),
        ("credits", loans.records.filter("refused")),
        ("repayments", payments.records.filter("refused")),
    ]
    rows = _union(
        [
            df.select(
                F.lit(t).alias("table_name"),
                "file_name",
                "client_id",
                record_key(t).alias("record_key"),
                "reason",
            )
            for t, df in parts
        ]
    )
    return first_reasons(rows)


def first_reasons(refused: DataFrame) -> DataFrame:
    """One row per (table_name, file_name, client_id, record_key) with the
    first of its reasons in the order not_null, domain, type, conflict, orphan."""
    order = F.create_map(*[x for i, r in enumerate(REASON_ORDER) for x in (F.lit(r), F.lit(i))])
    return (
        refused.groupBy("table_name", "file_name", "client_id", "record_key")
        .agg(F.min(F.element_at(order, F.col("reason"))).alias("_rank"))
        .select(
            "table_name",
            "file_name",
            "client_id",
            "record_key",
            F.element_at(F.array(*[F.lit(r) for r in REASON_ORDER]), F.col("_rank") + 1).alias("reason"),
        )
    )


def duplicate_passports(borrowers: DataFrame) -> DataFrame:
    """Passports delivered for several borrower ids and ids delivered with
    several passports, with the file where the second counterpart appeared."""
    recs = with_batch(borrowers).filter(F.col("passport").isNotNull() & F.col("client_id").isNotNull())

    def clashes(kind: str, key: str, other: str) -> DataFrame:
        firsts = recs.groupBy(key, other).agg(
            F.min(F.struct("batch", "file_name")).alias("first")
        )
        w = Window.partitionBy(key)
        ranked = firsts.withColumn("_holders", F.count(F.lit(1)).over(w)).withColumn(
            "_r", F.row_number().over(w.orderBy(F.col("first.batch"), F.col("first.file_name"), F.col(other)))
        )
        return ranked.filter((F.col("_holders") > 1) & (F.col("_r") == 2)).select(
            F.lit(kind).alias("kind"),
            F.col(key).cast("string").alias("value"),
            F.col("_holders").cast("long").alias("holders"),
            F.col("first.file_name").alias("first_file"),
        )

    return clashes("passport", "passport", "client_id").unionByName(clashes("client", "client_id", "passport"))


def batch_quality_summary(
    tables: dict[str, DataFrame],
    borrowers: BorrowerAcceptance,
    loans: LoanAcceptance,
    payments: PaymentAcceptance,
) -> DataFrame:
    """Per delivered file and column: records, distinct records, nulls and
    refused distinct records.  One aggregation per table, then an unpivot of
    a row per file, so the cost is one scan of each table."""
    refused = {
        "borrowers": borrowers.records.filter(F.col("reason").isNotNull()),
        "credits": loans.records.filter("refused"),
        "repayments": payments.records.filter("refused"),
    }
    out = []
    for table, df in tables.items():
        cols = TABLE_COLUMNS[table]
        counts = df.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("records"),
            *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n_{c}") for c in cols],
        )
        distinct = df.select(*cols, "file_name").distinct().groupBy("file_name").agg(
            F.count(F.lit(1)).alias("distinct_records")
        )
        bad = refused[table].groupBy("file_name").agg(F.count(F.lit(1)).alias("refused"))
        per_file = counts.join(distinct, "file_name").join(bad, "file_name", "left")
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls")) for c in cols])
        )
        out.append(
            per_file.select("file_name", "records", "distinct_records", "refused", stacked.alias("s")).select(
                "file_name",
                "s.column_name",
                "records",
                "distinct_records",
                F.col("s.nulls").cast("long").alias("nulls"),
                F.coalesce(F.col("refused"), F.lit(0)).cast("long").alias("refused"),
            )
        )
    return _union(out)


# --------------------------------------------------------------------------- history


TS_COLUMNS = {"loan_start_date", "loan_end_date", "payment_date", "payment_fact_date"}


def _as_text(c: str) -> Column:
    if c in TS_COLUMNS:
        return text_of(c, "timestamp")
    if c == "birth_date":
        return text_of(c, "date")
    return F.col(c).cast("string")


def ignored_corrections(
    credits: DataFrame, repayments: DataFrame, loans: LoanAcceptance, payments: PaymentAcceptance
) -> DataFrame:
    """Later resends of an accepted loan or payment whose values differ from the kept row."""

    def compare(table: str, raw: DataFrame, kept: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
        k = kept.select(*key, F.col("batch").alias("_kb"), *[_as_text(c).alias(f"_k_{c}") for c in cols])
        later = with_batch(raw).join(k, key).filter(F.col("batch") > F.col("_kb"))
        flags = {c: _as_text(c).isNotNull() & ~_as_text(c).eqNullSafe(F.col(f"_k_{c}")) for c in cols}
        rows = _explode_flags(later, flags)
        kept_value = F.coalesce(*[F.when(F.col("column_name") == c, F.col(f"_k_{c}")) for c in cols])
        sent_value = F.coalesce(*[F.when(F.col("column_name") == c, _as_text(c)) for c in cols])
        pn = F.col("payment_number").cast("int") if "payment_number" in key else F.lit(None).cast("int")
        return rows.select(
            F.lit(table).alias("table_name"),
            "client_id",
            "loan_name",
            pn.alias("payment_number"),
            "file_name",
            "column_name",
            kept_value.alias("kept_value"),
            sent_value.alias("sent_value"),
        )

    loan_cols = [c for c in CREDIT_COLUMNS if c not in LOAN_KEY]
    pay_cols = [c for c in REPAYMENT_COLUMNS if c not in PAYMENT_KEY]
    return (
        compare("credits", credits, loans.kept, LOAN_KEY, loan_cols)
        .unionByName(compare("repayments", repayments, payments.kept, PAYMENT_KEY, pay_cols))
        .distinct()
    )


ATTRIBUTES = [c for c in BORROWER_COLUMNS if c != "client_id"]


def borrower_changes(history: DataFrame) -> DataFrame:
    """Per borrower and batch, the attributes whose accepted value changed
    from the previous accepted record (byte for byte; two nulls are equal)."""
    w = Window.partitionBy("client_id").orderBy("batch")
    prev = history.select(
        "client_id",
        "batch",
        F.lag("batch").over(w).alias("_prev_batch"),
        *[_as_text(c).alias(f"_n_{c}") for c in ATTRIBUTES],
        *[F.lag(_as_text(c)).over(w).alias(f"_o_{c}") for c in ATTRIBUTES],
    ).filter(F.col("_prev_batch").isNotNull())
    flags = {c: ~F.col(f"_n_{c}").eqNullSafe(F.col(f"_o_{c}")) for c in ATTRIBUTES}
    rows = _explode_flags(prev, flags)

    def pick(prefix: str) -> Column:
        return F.coalesce(*[F.when(F.col("column_name") == c, F.col(f"{prefix}{c}")) for c in ATTRIBUTES])

    return rows.select(
        "client_id",
        F.col("batch").cast("int").alias("batch"),
        "column_name",
        pick("_o_").alias("old_value"),
        pick("_n_").alias("new_value"),
    )


DRIFT_COLUMNS = [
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


def mart_drift(facts: DataFrame, loans: DataFrame, history: DataFrame, current: DataFrame, last_batch) -> DataFrame:
    """Mart values frozen at load time that differ from the borrower's current ones.

    Differences are found once per (borrower, batch) on the small borrower
    side and go onto loans, then onto the mart rows (`facts`) of that loan and
    batch, so a borrower with very many payments is no hot key."""
    cur = current.select("client_id", *[_as_text(c).alias(f"_c_{c}") for c in DRIFT_COLUMNS])
    then = borrowers_by_batch(history, last_batch).select(
        "client_id", F.col("as_of_batch").alias("batch"), *[_as_text(c).alias(f"_m_{c}") for c in DRIFT_COLUMNS]
    )
    diffs = then.join(cur, "client_id")
    flags = {c: ~F.col(f"_m_{c}").eqNullSafe(F.col(f"_c_{c}")) for c in DRIFT_COLUMNS}

    def pick(prefix: str) -> Column:
        return F.coalesce(*[F.when(F.col("column_name") == c, F.col(f"{prefix}{c}")) for c in DRIFT_COLUMNS])

    drift = _explode_flags(diffs, flags).select(
        "client_id", "batch", "column_name", pick("_m_").alias("mart_value"), pick("_c_").alias("current_value")
    )
    by_loan = loans.select("client_id", "loan_name").join(drift, "client_id")
    rows = facts.select("client_id", "loan_name", "payment_number", "batch")
    return rows.join(by_loan, ["client_id", "loan_name", "batch"]).select(
        "client_id", "loan_name", "payment_number", "column_name", "mart_value", "current_value"
    )


__all__ = [
    "batch_quality_summary",
    "borrower_changes",
    "check_domain",
    "check_foreign_key",
    "check_not_null",
    "check_unique",
    "conform_schema",
    "duplicate_passports",
    "ignored_corrections",
    "mart_drift",
    "quarantine_bad_records",
]
