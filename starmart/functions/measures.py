"""Fact measures, computed in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.cleansing import col_of

LINE_TOTAL_TYPE = "decimal(18,2)"
MONEY_TYPE = "decimal(19,4)"


def line_total(
    price: Column | str,
    discount: Column | str,
    qty: Column | str,
    discount_kind: str = "amount",
) -> Column:
    """Line total stored as decimal(18,2), halves rounded away from zero.

    ``discount_kind='amount'`` subtracts the discount per unit:
    (price - discount) x quantity. ``'rate'`` applies it as a fraction:
    price x (1 - discount) x quantity. NULL in any operand gives NULL.
    """
    p, d, q = col_of(price), col_of(discount), col_of(qty)
    if discount_kind == "amount":
        exact = (p - d) * q
    elif discount_kind == "rate":
        exact = p * (F.lit(1) - d.cast("decimal(5,4)")) * q
    else:
        raise ValueError("discount_kind must be 'amount' or 'rate'")
    return exact.cast(LINE_TOTAL_TYPE)


def line_amount_2dp(price: Column | str, discount: Column | str, qty: Column | str) -> Column:
    """(price - discount) x quantity rounded to two places, as a sum term."""
    return line_total(price, discount, qty).cast("decimal(28,2)")


def total_due(subtotal: Column | str, tax: Column | str, freight: Column | str) -> Column:
    """Order total: subtotal + tax + freight as money; a NULL part gives NULL."""
    return (col_of(subtotal) + col_of(tax) + col_of(freight)).cast(MONEY_TYPE)


def revenue_sum(c: Column | str = "line_total") -> Column:
    """Sum of line totals as decimal(28,2); NULLs are ignored and no rows give 0."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast("decimal(28,2)")
