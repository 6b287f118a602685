"""Money arithmetic: exact decimal sums, rounded once at the end."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(col: Column, type_name: str = "decimal(14,2)") -> Column:
    """Round to cents, halves away from zero, and cast to the stored type."""
    return F.round(col, 2).cast(type_name)


def sum_money(col: Column, type_name: str = "decimal(18,2)") -> Column:
    """Exact sum of a decimal column, rounded to cents only after summing."""
    return round_money(F.sum(col), type_name)


def whole_cents(cents: Column, parts: Column, type_name: str = "decimal(18,2)") -> Column:
    """``cents / parts`` cents as money, halves away from zero.

    Both are whole ``decimal(38,0)`` numbers. The rounding is whole-number
    arithmetic too, so no digit of the quotient is cut off before it.
    """
    doubled, whole = F.abs(cents) * 2 + parts, parts * 2
    quotient = ((doubled - doubled % whole) / whole).cast("decimal(20,0)")
    signed = F.when(cents < 0, -quotient).otherwise(quotient)
    return (signed * F.lit(Decimal("0.01"))).cast(type_name)
