"""Column expressions shared by the operators."""

from parley.functions.sides import is_courier, is_customer, opener_label, side_label
from parley.functions.times import (
    month_label,
    sent_seconds,
    utc_date,
    utc_month,
    utc_year,
)

__all__ = [
    "is_courier",
    "is_customer",
    "month_label",
    "opener_label",
    "sent_seconds",
    "side_label",
    "utc_date",
    "utc_month",
    "utc_year",
]
