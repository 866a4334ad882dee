"""Derive billing cycle intervals from payments and number them per student."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsebook.frames import prevent_filter_pushdown
from lapsebook.functions.dates import to_calendar_date, add_days
from lapsebook.operators.ordered import (
    OrderedGroups,
    max_aggregate,
    min_aggregate,
    row_count,
)
from lapsebook.settings import Settings

CYCLE_COLUMNS = (
    "payment_id",
    "student_id",
    "plan_hours",
    "price_per_hour_usd",
    "cycle_start",
    "cycle_start_date",
    "cycle_end_exclusive",
    "cycle_number",
    "is_renewal",
    "is_closed",
)

# Order each student's payments by timestamp, nulls last, breaking ties by ascending payment ID.
PAYMENT_ORDER = ("cycle_start IS NULL", "cycle_start", "payment_id")


def _payment_sort_struct(*extra_cols: str) -> Column:
    """Return a struct of the payment sort keys followed by ``extra_cols``."""
    return F.expr(f"struct({', '.join(PAYMENT_ORDER + extra_cols)})")


def close_date() -> Column:
    """Return the date on which a cycle ends."""
    return to_calendar_date("cycle_end_exclusive")


def build_cycle_intervals(payments: DataFrame, cycle_days: int) -> DataFrame:
    """Convert staged payments into half-open intervals of ``cycle_days`` days."""
    cycles = prevent_filter_pushdown(payments, "payment_at").withColumnRenamed(
        "payment_at", "cycle_start"
    )
    return cycles.withColumns(
        {
            "cycle_start_date": to_calendar_date("cycle_start"),
            "cycle_end_exclusive": add_days("cycle_start", cycle_days),
        }
    )


def flag_closed(cycles: DataFrame, as_of: date) -> DataFrame:
    """Set ``is_closed``, which is true for cycles that end at any time on or before ``as_of``."""
    return cycles.withColumn("is_closed", close_date() <= F.lit(as_of))


def flag_renewals(cycles: DataFrame, all_cycles: DataFrame) -> DataFrame:
    """Add ``is_renewal`` to any subset of ``all_cycles`` without computing cycle numbers.

    Each student's first payment is found by aggregation, which reduces large accounts before the
    shuffle. The result is joined back on ``payment_id``, so the join key is not skewed.
    """
    first_payments = (
        all_cycles.groupBy("student_id")
        .agg(F.min(_payment_sort_struct()).alias("first"))
        .selectExpr("first.payment_id", "true AS is_first")
    )
    return (
        cycles.join(first_payments, "payment_id", "left")
        .withColumn("is_renewal", F.isnull("is_first"))
        .drop("is_first")
    )


def add_cycle_numbers(cycles: DataFrame, student_groups: OrderedGroups) -> DataFrame:
    """Add ``cycle_number``, ``is_renewal`` and ``previous_cycle_end``.

    Numbering does not reset after a gap. Payments with a null ``student_id`` form a single group.
    """
    return (
        student_groups.over_earlier(
            cycles,
            PAYMENT_ORDER,
            n_earlier=row_count(),
            previous=max_aggregate(_payment_sort_struct("cycle_end_exclusive")),
        )
        .withColumns(
            {
                "cycle_number": F.expr("n_earlier + 1"),
                "is_renewal": F.expr("n_earlier > 0"),
                "previous_cycle_end": F.expr("previous.cycle_end_exclusive"),
            }
        )
        .drop("n_earlier", "previous")
    )


def add_next_cycle(cycles: DataFrame, student_groups: OrderedGroups) -> DataFrame:
    """Add ``next_start_date`` and ``next_plan_hours`` from the student's next payment."""
    return (
        student_groups.over_later(
            cycles,
            PAYMENT_ORDER,
            later=min_aggregate(_payment_sort_struct("plan_hours")),
        )
        .withColumns(
            {
                "next_start_date": to_calendar_date("later.cycle_start"),
                "next_plan_hours": F.expr("later.plan_hours"),
            }
        )
        .drop("later")
    )


def build_numbered_cycles(payments: DataFrame, cycle_days: int) -> DataFrame:
    """Build cycles from staged payments, including the columns from ``add_cycle_numbers``."""
    return add_cycle_numbers(
        build_cycle_intervals(payments, cycle_days),
        OrderedGroups(payments, "student_id"),
    )


def payment_cycles(payments: DataFrame, settings: Settings) -> DataFrame:
    """Return one cycle per staged payment with its bounds, number, renewal flag and closed flag."""
    numbered = build_numbered_cycles(payments, settings.cycle_days)
    return flag_closed(numbered, settings.as_of).select(*CYCLE_COLUMNS)
