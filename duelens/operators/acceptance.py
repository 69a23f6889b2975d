"""Which delivered records the warehouse accepts, batch by batch.

Batches load in numeric order.  Borrowers are upserted: every valid,
non-conflicting record of a batch becomes the borrower's current record.
Loans and payments are insert-if-absent: the first valid record of a key wins
and later resends, corrected or not, are ignored.

A borrower record is refused when it breaks a record rule (see
`validation`), when another valid record of its batch has the same client_id
with other values or the same passport with another client_id, or when its
client_id was accepted earlier with another passport or its passport earlier
for another client_id.  Once a (client_id, passport) pair is accepted it
stays the only pair either side can have, so every pair is decided at the
batch where it first appears.  Pairs whose client and passport never meet a
rival are accepted outright; only the rare rival pairs go through a few
rounds of running aggregates (one round per link of the longest rival
chain, independent of the number of batches).

A loan is an orphan until its borrower is accepted in the same or an earlier
batch; a payment until its loan is.  A payment is flagged (status) when it
was paid after its due date or below the loan's instalment.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duelens.functions.columns import batch_number
from duelens.operators.keys import assign_surrogate_key
from duelens.operators.validation import narrowed, record_reason
from duelens.schemas import BORROWER_COLUMNS, CREDIT_COLUMNS, REPAYMENT_COLUMNS
from duelens.session import checkpoint_root
from duelens.sources.tables import Deliveries

LOAN_KEY = ["client_id", "loan_name"]
PAYMENT_KEY = ["client_id", "loan_name", "payment_number"]


# Records that one task takes in when a table is dealt to tasks by its length.
ROWS_PER_TASK = 500_000


def dealt_by_loan(records: DataFrame) -> DataFrame:
    """Payment records dealt by loan to as many tasks as their number asks for.

    Everything that follows happens within a loan, in the same tasks, so the
    memory of a task stays the same however long the table is.  Short tables
    stay as they are.  Others can't be left to the session's shuffle partitions,
    as adaptive execution merges these until there are few more than cores; but
    with fewer tasks than these, the join with the loans would deal them again.
    """
    tasks = -(-records.count() // ROWS_PER_TASK)
    spark = records.sparkSession
    if tasks <= spark.sparkContext.defaultParallelism:
        return records
    return records.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *LOAN_KEY)


def with_batch(df: DataFrame) -> DataFrame:
    return df.withColumn("batch", batch_number("file_name"))


def batch_files(records: DataFrame) -> DataFrame:
    """(file_name, records, batch) of every batch file that the records come from; reads the file names only.

    The number is taken from each counted name.  As it depends on the count, Spark can't select by it before counting,
    which would take it from the name of every record.
    """
    counted = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    return counted.withColumn("batch", F.when(F.col("records") > 0, batch_number("file_name"))).where("batch IS NOT NULL")


def distinct_records(df: DataFrame, columns, files: list[str] | None = None) -> DataFrame:
    """One row per batch and distinct record; `copies` counts its exact repeats.

    With `files`, the names of all files that the records come from, the
    smallest name is found by its place among them.  Numbers, unlike texts, are
    aggregated by hash, so the records aren't sorted.
    """
    first = F.min("file_name")
    if files:
        names = F.array(*map(F.lit, sorted(files)))
        first = F.element_at(names, F.min(F.array_position(names, F.col("file_name"))).cast("int"))
    return df.groupBy("batch", *columns).agg(first.alias("file_name"), F.count(F.lit(1)).alias("copies"))


# --------------------------------------------------------------------------- borrowers


def _accept_rival_pairs(rivals: DataFrame) -> DataFrame:
    """Decide the rival (client_id, passport, first) pairs.

    A pair is accepted at its first batch unless a pair sharing its client
    or its passport was accepted earlier.  Pairs of one batch never share a
    side (in-batch clashes were refused), so each pair depends only on its
    earlier rivals.  Every round decides the pairs whose earlier rivals are
    all decided: refused if one of them was accepted, accepted otherwise.
    The earliest undecided pair is always decidable, so the number of
    rounds is the length of the longest chain of rivals (usually one or
    two), not the number of batches.  A round is two running aggregates
    (per client and per passport, in batch order) over the rival pairs
    only -- no pairs of rivals are ever formed -- checkpointed to keep
    plans short.
    """
    state = (
        rivals.select("client_id", "passport", "first")
        .withColumn("verdict", F.lit(None).cast("boolean"))
        .checkpoint(eager=True)
    )
    before_client = Window.partitionBy("client_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    before_passport = Window.partitionBy("passport").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    accepted = F.when(F.col("verdict"), F.lit(1)).otherwise(F.lit(0))
    undecided = F.when(F.col("verdict").isNull(), F.lit(1)).otherwise(F.lit(0))
    while state.filter(F.col("verdict").isNull()).limit(1).count() > 0:
        taken = (
            F.coalesce(F.max(accepted).over(before_client), F.lit(0))
            + F.coalesce(F.max(accepted).over(before_passport), F.lit(0))
        ) > 0
        pending = (
            F.coalesce(F.sum(undecided).over(before_client), F.lit(0))
            + F.coalesce(F.sum(undecided).over(before_passport), F.lit(0))
        ) > 0
        decided = (
            F.when(F.col("verdict").isNotNull(), F.col("verdict"))
            .when(taken, F.lit(False))
            .when(~pending, F.lit(True))
        )
        state = state.select("client_id", "passport", "first", decided.alias("verdict")).checkpoint(eager=True)
    return state.filter("verdict").select("client_id", "passport", F.col("first").cast("int").alias("since"))


@dataclass(frozen=True)
class BorrowerAcceptance:
    records: DataFrame  # distinct records per batch, with reason (null when accepted)
    history: DataFrame  # accepted records, typed: one per (client_id, batch)
    pairs: DataFrame  # accepted (client_id, passport, since)


def accept_borrowers(borrowers: DataFrame) -> BorrowerAcceptance:
    """Borrower records with their verdict.  The borrower side is the smallest
    entity, so its intermediate results are checkpointed: the rival fold and
    every downstream plan (loans, mart, dimensions) then read them instead of
    recomputing the record pipeline."""
    checkpoint_root(borrowers.sparkSession)
    recs = distinct_records(with_batch(borrowers), BORROWER_COLUMNS).withColumn(
        "rule", record_reason("borrowers")
    )
    valid = F.col("rule").isNull()
    by_client = Window.partitionBy("batch", "client_id")
    by_passport = Window.partitionBy("batch", "passport")
    recs = (
        recs.withColumn("_n", F.count(F.when(valid, F.lit(1))).over(by_client))
        .withColumn("_lo", F.min(F.when(valid, F.col("client_id"))).over(by_passport))
        .withColumn("_hi", F.max(F.when(valid, F.col("client_id"))).over(by_passport))
        .withColumn("clash", valid & ((F.col("_n") > 1) | (F.col("_lo") != F.col("_hi"))))
        .drop("_n", "_lo", "_hi")
        .checkpoint(eager=True)
    )
    candidates = recs.filter(valid & ~F.col("clash"))

    first = candidates.groupBy("client_id", "passport").agg(F.min("batch").alias("first"))
    rival = (F.count(F.lit(1)).over(Window.partitionBy("client_id")) > 1) | (
        F.count(F.lit(1)).over(Window.partitionBy("passport")) > 1
    )
    first = first.withColumn("rival", rival).checkpoint(eager=True)
    clear = first.filter(~F.col("rival")).select("client_id", "passport", F.col("first").alias("since"))
    pairs = clear.unionByName(_accept_rival_pairs(first.filter(F.col("rival"))))

    status = recs.join(pairs, ["client_id", "passport"], "left")
    accepted = valid & ~F.col("clash") & F.col("since").isNotNull() & (F.col("batch") >= F.col("since"))
    status = (
        status.withColumn("accepted", F.coalesce(accepted, F.lit(False)))
        .withColumn("reason", F.coalesce(F.col("rule"), F.when(~F.col("accepted"), F.lit("conflict"))))
        .checkpoint(eager=True)
    )
    history = status.filter("accepted").select(
        *narrowed("borrowers", BORROWER_COLUMNS), "batch", "file_name", "since"
    )
    accepted_pairs = status.filter("accepted").groupBy("client_id", "passport").agg(F.min("since").alias("since"))
    return BorrowerAcceptance(records=status, history=history, pairs=accepted_pairs)


def current_borrowers(history: DataFrame) -> DataFrame:
    """Type-1 dimension: each borrower's accepted record from its highest batch."""
    latest = Window.partitionBy("client_id").orderBy(F.col("batch").desc())
    return history.withColumn("_r", F.row_number().over(latest)).filter("_r = 1").drop("_r")


def borrowers_by_batch(history: DataFrame, last_batch) -> DataFrame:
    """For every borrower and every batch from its first acceptance up to
    `last_batch`, the record in force then (the accepted one of the highest
    batch not above it).  One row per (client_id, batch): as many rows as the
    cumulative deliveries already hold, so it never outgrows its input."""
    nxt = F.lead("batch").over(Window.partitionBy("client_id").orderBy("batch"))
    upto = F.coalesce(nxt - F.lit(1), F.greatest(F.lit(last_batch).cast("int"), F.col("batch")))
    return (
        history.withColumn("_upto", upto)
        .withColumn("as_of_batch", F.explode(F.sequence(F.col("batch"), F.col("_upto"))))
        .drop("_upto")
    )


# --------------------------------------------------------------------------- loans


@dataclass(frozen=True)
class LoanAcceptance:
    records: DataFrame  # distinct records per batch with reason / refused
    kept: DataFrame  # first valid record per loan key, typed, with batch


def accept_credits(credits: DataFrame, borrower_pairs: DataFrame) -> LoanAcceptance:
    client_since = borrower_pairs.select("client_id", F.col("since").alias("client_since"))
    recs = (
        distinct_records(with_batch(credits), CREDIT_COLUMNS)
        .join(client_since, "client_id", "left")
        .withColumn(
            "reason",
            F.coalesce(
                record_reason("credits"),
                F.when(
                    F.col("client_since").isNull() | (F.col("client_since") > F.col("batch")),
                    F.lit("orphan"),
                ),
            ),
        )
    )
    valid = F.col("reason").isNull()
    loan = Window.partitionBy(*LOAN_KEY)
    recs = recs.withColumn("key_since", F.min(F.when(valid, F.col("batch"))).over(loan)).withColumn(
        "refused",
        ~valid & ~F.coalesce(F.col("key_since") < F.col("batch"), F.lit(False)),
    )
    pick = loan.orderBy("batch", "loan_amount", "loan_start_date", "loan_end_date", "payment_numbers", "paid_amount")
    kept = (
        recs.filter(valid)
        .withColumn("_r", F.row_number().over(pick))
        .filter("_r = 1")
        .select(*narrowed("credits", CREDIT_COLUMNS), "batch", "file_name")
    )
    return LoanAcceptance(records=recs, kept=kept)


# --------------------------------------------------------------------------- payments


@dataclass(frozen=True)
class PaymentAcceptance:
    records: DataFrame  # distinct records per batch with reason / refused
    kept: DataFrame  # first valid record per payment key, typed, with batch, status and loan columns


LOAN_COLUMNS_FOR_PAYMENTS = ["loan_amount", "loan_start_date", "loan_end_date", "payment_numbers", "paid_amount"]


def accept_repayments(repayments: DataFrame, loans: DataFrame) -> PaymentAcceptance:
    """Payments are joined to their loan first (one shuffle on the loan key,
    which spreads even a borrower with very many payments); the first-record
    pick and the de-duplicated record list both reuse that partitioning."""
    loan_side = loans.select(
        *LOAN_KEY, F.col("batch").alias("loan_since"), *LOAN_COLUMNS_FOR_PAYMENTS
    )
    joined = (
        with_batch(repayments)
        .join(loan_side, LOAN_KEY, "left")
        .withColumn(
            "reason",
            F.coalesce(
                record_reason("repayments"),
                F.when(
                    F.col("loan_since").isNull() | (F.col("loan_since") > F.col("batch")),
                    F.lit("orphan"),
                ),
            ),
        )
    )
    key = Window.partitionBy(*PAYMENT_KEY)
    pick = key.orderBy("batch", "payment_date", "payment_fact_date", "paid_fact_amount")
    status = (F.col("payment_fact_date") > F.col("payment_date")) | (
        F.col("paid_fact_amount") < F.col("paid_amount")
    )
    kept = (
        joined.filter(F.col("reason").isNull())
        .withColumn("_r", F.row_number().over(pick))
        .filter("_r = 1")
        .select(
            *narrowed("repayments", REPAYMENT_COLUMNS),
            F.coalesce(status, F.lit(False)).alias("status"),
            "batch",
            "file_name",
            *LOAN_COLUMNS_FOR_PAYMENTS,
        )
    )
    recs = joined.groupBy("batch", *REPAYMENT_COLUMNS, "loan_since", *LOAN_COLUMNS_FOR_PAYMENTS, "reason").agg(
        F.min("file_name").alias("file_name"), F.count(F.lit(1)).alias("copies")
    )
    valid = F.col("reason").isNull()
    recs = recs.withColumn("key_since", F.min(F.when(valid, F.col("batch"))).over(key)).withColumn(
        "refused",
        ~valid & ~F.coalesce(F.col("key_since") < F.col("batch"), F.lit(False)),
    )
    return PaymentAcceptance(records=recs, kept=kept)


# --------------------------------------------------------------------------- portfolio


class Portfolio:
    """The warehouse state after loading every delivered batch in order."""

    def __init__(self, borrowers: BorrowerAcceptance, loans: LoanAcceptance, payments: PaymentAcceptance, deliveries: Deliveries):
        self.borrowers = borrowers
        self.loans = loans
        self.payments = payments
        self.deliveries = deliveries
        self._last_batch: int | None = None

    @property
    def last_batch(self) -> int | None:
        """Highest delivered batch number; computed once, only when needed."""
        if self._last_batch is None:
            self._last_batch = last_delivered_batch(self.deliveries)
        return self._last_batch

    def core_borrowers(self) -> DataFrame:
        return current_borrowers(self.borrowers.history).select(*BORROWER_COLUMNS)

    def _buckets(self) -> int:
        """Numbering buckets for surrogate ids: a multiple of the shuffle width."""
        width = int(self.loans.kept.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return max(4096, 16 * width)

    def core_credits(self) -> DataFrame:
        ids = assign_surrogate_key(self.loans.kept, LOAN_KEY, buckets=self._buckets())
        return ids.select("id", *CREDIT_COLUMNS)

    def core_repayments(self) -> DataFrame:
        ids = assign_surrogate_key(self.payments.kept, PAYMENT_KEY, buckets=self._buckets())
        return ids.select("id", *REPAYMENT_COLUMNS, "status")

    def facts(self) -> DataFrame:
        """Mart rows without the borrower attributes.  Every accepted payment's
        loan was accepted no later, and so was its borrower, so each accepted
        payment has exactly one mart row: reports that read no borrower
        attribute use this and skip the borrower join."""
        return self.payments.kept.select(
            "client_id", "loan_name", "loan_amount", "loan_start_date", "loan_end_date", "paid_amount",
            "payment_number", "payment_date", "payment_fact_date", "paid_fact_amount", "status", "batch",
        )

    def mart(self) -> DataFrame:
        from duelens.operators.mart import build_mart

        return build_mart(self.payments.kept, self.loans.kept, self.borrowers.history, self.last_batch)


def last_delivered_batch(deliveries: Deliveries) -> int | None:
    """Highest batch number among the delivered files (one small aggregate)."""
    names = (
        deliveries.borrowers.select("file_name")
        .unionByName(deliveries.credits.select("file_name"))
        .unionByName(deliveries.repayments.select("file_name"))
    )
    return batch_files(names).agg(F.max("batch")).first()[0]


def load_portfolio(deliveries: Deliveries) -> Portfolio:
    deliveries = replace(deliveries, repayments=dealt_by_loan(deliveries.repayments))
    borrowers = accept_borrowers(deliveries.borrowers)
    loans = accept_credits(deliveries.credits, borrowers.pairs)
    payments = accept_repayments(deliveries.repayments, loans.kept)
    return Portfolio(borrowers, loans, payments, deliveries)
