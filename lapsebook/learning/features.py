"""Point-in-time payment features that do not leak future data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsebook.operators.curves import SEGMENT_KEYS
from lapsebook.sources.schemas import STUDENT_LABEL_COLUMNS

# Categorical factors for a payment and its student, mapping each name to a SQL expression.
PROFILE_FACTORS = {name: name for name in (*SEGMENT_KEYS, *STUDENT_LABEL_COLUMNS)}


def share_booked_sql(day: str | int) -> str:
    """Return SQL for the share of the plan booked by a day of the cycle, clamped to [0, 1]."""
    return f"least(greatest(try_divide(booked[{day}], 100D * plan_hours), 0D), 1D)"


FINAL_SHARE = share_booked_sql("size(booked) - 1")


def add_usage_history(usage: DataFrame, cycle_days: int) -> DataFrame:
    """Add the student's closed cycle count (``n_past``) and mean share used (``past_share``).

    Only cycles that had closed by the payment's start date count; an overlapping cycle would leak
    future bookings. Cycles are pre-aggregated by date, so each window partition has at most one
    row per calendar day.
    """
    history_window = (
        Window.partitionBy("student_id")
        .orderBy(F.unix_date("cycle_start_date"))
        .rangeBetween(Window.unboundedPreceding, -cycle_days)
    )
    history = (
        usage.filter(
            "student_id IS NOT NULL AND cycle_start_date IS NOT NULL AND plan_hours > 0"
        )
        .groupBy("student_id", "cycle_start_date")
        .agg(F.count("*").alias("n"), F.expr(f"sum({FINAL_SHARE}) AS shares"))
        .select(
            "student_id",
            "cycle_start_date",
            F.sum("n").over(history_window).alias("n_past"),
            (
                F.sum("shares").over(history_window) / F.sum("n").over(history_window)
            ).alias("past_share"),
        )
    )
    return usage.join(history, ["student_id", "cycle_start_date"], "left")
