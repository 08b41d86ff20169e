"""Exact integer and money arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(dividend: Column, divisor: int | Column) -> Column:
    """Integer division truncated toward zero, exact for any long."""
    divisor = divisor if isinstance(divisor, Column) else F.lit(divisor)
    return F.call_function("div", dividend, divisor)


def rate(value: str | Decimal, precision: int = 6, scale: int = 4) -> Column:
    """An exact decimal literal; never a binary float."""
    return F.lit(str(value)).cast(f"decimal({precision},{scale})")


def round_to_pesos(amount: Column) -> Column:
    """Round an exact decimal amount to whole pesos, ties away from zero."""
    return F.round(amount, 0).cast("long")
