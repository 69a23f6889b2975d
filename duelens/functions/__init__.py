"""Column expressions shared by the operators and plans."""

from duelens.functions.columns import (
    amount_bucket,
    batch_number,
    days_between,
    due_date,
    keyed_uniform,
    period_of,
    share_hundredths,
    share_pct,
    text_of,
    whole_in_range,
)

__all__ = [
    "amount_bucket",
    "batch_number",
    "days_between",
    "due_date",
    "keyed_uniform",
    "period_of",
    "share_hundredths",
    "share_pct",
    "text_of",
    "whole_in_range",
]
