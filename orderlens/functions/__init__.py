"""Reusable column expressions."""

from orderlens.functions.expressions import (
    ALLOWED_STATUSES,
    COMPLETED,
    line_amount,
    money,
    month_label,
    month_start,
    pct,
    rounded_ratio,
)

__all__ = ["ALLOWED_STATUSES", "COMPLETED", "line_amount", "money", "month_label", "month_start", "pct",
           "rounded_ratio"]
