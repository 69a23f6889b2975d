"""Overdue notices: who still needs a reminder, and how well notices reach people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duelens.functions.columns import days_between, share_pct

LOAN = ["client_id", "loan_name"]
PAYMENT = ["client_id", "loan_name", "payment_number"]


def late_and_short() -> list[Column]:
    """Days that a payment was late and roubles that it was short, 0 if it wasn't."""
    late, short = days_between("payment_fact_date", "payment_date"), F.col("paid_amount") - F.col("paid_fact_amount")
    return [F.greatest(late, F.lit(0)).cast("int").alias("days_late"), F.greatest(short, F.lit(0)).cast("int").alias("shortfall")]


def notification_candidates(payments: DataFrame, notices: DataFrame, borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Flagged payments with no delivered notice yet, with attempts so far.

    `payments` are accepted payments carrying the loan's `paid_amount`.
    Notices are reduced to one row per payment before any join, so repeated
    log rows count once and the joins stay one-to-one.  Names and phones go
    onto loans first: a borrower with very many payments is no hot key then.
    """
    flagged = payments.filter("status").select(
        *PAYMENT,
        *late_and_short(),
    )
    per_payment = notices.groupBy(*PAYMENT).agg(
        F.count_distinct("notice_id").alias("attempts"),
        F.max("sent_ts").alias("last_attempt"),
        F.max((F.col("outcome") == "delivered").cast("int")).alias("delivered"),
    )
    open_ = flagged.join(per_payment, PAYMENT, "left").filter(F.coalesce(F.col("delivered"), F.lit(0)) == 0)
    people = loans.select(*LOAN).join(borrowers.select("client_id", "fio", "phone"), "client_id")
    return open_.join(people, LOAN, "left").select(
        *PAYMENT,
        "fio",
        "phone",
        "days_late",
        "shortfall",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        "last_attempt",
    )


def notice_effectiveness(notices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per channel and outcome: notices sent, distinct payments they concern,
    how many of those are flagged and how many are unknown to the warehouse."""
    known = payments.select(*PAYMENT, F.col("status").alias("_flag"))
    rows = notices.distinct().join(known, PAYMENT, "left")
    per_payment = rows.groupBy("channel", "outcome", *PAYMENT).agg(
        F.max(F.col("_flag").cast("int")).alias("flag"),
        F.max(F.col("_flag").isNull().cast("int")).alias("unknown"),
    )
    payment_counts = per_payment.groupBy("channel", "outcome").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(F.col("flag") == 1, F.lit(1))).alias("flagged_payments"),
        F.count(F.when(F.col("unknown") == 1, F.lit(1))).alias("unknown_payments"),
    )
    notice_counts = rows.select("channel", "outcome", "notice_id").distinct().groupBy("channel", "outcome").agg(
        F.count(F.lit(1)).alias("notices")
    )
    on = (notice_counts["outcome"].eqNullSafe(payment_counts["outcome"])) & (
        notice_counts["channel"].eqNullSafe(payment_counts["channel"])
    )
    return notice_counts.join(payment_counts, on, "inner").select(
        notice_counts["channel"], notice_counts["outcome"], "notices", "payments", "flagged_payments", "unknown_payments"
    )


def notice_response(notices: DataFrame, payments: DataFrame) -> DataFrame:
    """Do borrowers pay the next instalment properly after a notice about an overdue one?

    Counts flagged payments that have a next one, by whether a notice reached
    the borrower before that next payment was due, and by the first such
    notice's channel.
    """
    in_loan = Window.partitionBy(*LOAN).orderBy("payment_number")
    following = F.lead(F.struct("payment_number", "payment_date", "status")).over(in_loan)
    units = (
        payments.select(*PAYMENT, "payment_date", "status")
        .withColumn("next", following)
        .filter(F.col("status") & (F.col("next.payment_number") == F.col("payment_number").cast("int") + 1))
        .select(*PAYMENT, F.col("next.payment_date").alias("next_due"), F.col("next.status").alias("next_flag"))
    )
    delivered = notices.filter(F.col("outcome") == "delivered").select(*PAYMENT, "notice_id", "sent_ts", "channel")
    first = (
        units.select(*PAYMENT, "next_due")
        .join(delivered, PAYMENT)
        .filter(F.col("sent_ts") < F.col("next_due"))
        .groupBy(*PAYMENT)
        .agg(F.min(F.struct("sent_ts", "notice_id", "channel")).alias("notice"))
    )
    per_group = (
        units.join(first, PAYMENT, "left")
        .groupBy(F.col("notice").isNotNull().alias("notified"), F.col("notice.channel").alias("channel"))
        .agg(F.count(F.lit(1)).alias("payments"), F.count(F.when(F.col("next_flag"), F.lit(1))).alias("next_overdue"))
    )
    return per_group.withColumn("pct_next_overdue", share_pct("next_overdue", "payments"))
