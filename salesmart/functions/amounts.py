"""Exact decimal arithmetic for order lines and averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import MONEY


def composite_key(*ids: Column) -> Column:
    """``'<first>-<second>'`` text key."""
    return F.concat_ws("-", *[i.cast("string") for i in ids])


def gross_amount(qty: Column, price: Column) -> Column:
    """Quantity times unit price, ``decimal(19,4)``."""
    return (qty.cast("decimal(10,0)") * price).cast(MONEY)


def discount_amount(gross: Column, rate: Column) -> Column:
    """Gross times rate, rounded half-up to 7 places and then to 4.

    Rounding twice is deliberate: a single rounding of 0.00004995 would give
    0.0000 instead of 0.0001.  NULL when the rate is NULL.
    """
    return F.round(gross * rate, 7).cast(MONEY)


def average_order_value(net: Column, orders: Column) -> Column:
    """Net over order count as ``decimal(19,4)`` rounded half-up; NULL on no orders."""
    return F.try_divide(net, orders.cast("decimal(20,0)")).cast(MONEY)
