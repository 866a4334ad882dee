"""Decimal types for hours and money, with safe sum and division helpers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_TYPE = "decimal(38,2)"
PAID_TYPE = "decimal(38,2)"
BREAKAGE_TYPE = "decimal(38,4)"
COMMISSION_TYPE = "decimal(38,5)"


def to_hundredths(hours: str) -> Column:
    """Convert hours to integer hundredths, which sum exactly and much faster than decimals."""
    return F.expr(f"coalesce(CAST({hours} * 100 AS bigint), 0)")


def to_hours(hundredths: Column) -> Column:
    """Convert integer hundredths of an hour to decimal hours."""
    return (hundredths.cast("decimal(35,0)") * Decimal("0.01")).cast(HOURS_TYPE)


def sum_or_zero(amount: Column | str, sql_type: str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(sql_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when ``denominator`` is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def clamp(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Limit a value to a range. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
