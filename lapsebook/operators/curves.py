"""Burn curves: the average cumulative share of plan hours booked, per segment and day.

A segment is a combination of plan size and renewal flag. Internally, each curve is a single row
with an array column; ``explode_curves_by_day`` produces the published format, one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsebook.functions.keys import surrogate_key
from lapsebook.settings import Settings

SEGMENT_KEYS = ("plan_hours", "is_renewal")


def sum_daily_arrays(array_col: str, cycle_days: int) -> Column:
    """Return an aggregate expression for the element-wise sum of arrays indexed by day."""
    sums = ", ".join(f"sum(get({array_col}, {day}))" for day in range(cycle_days + 1))
    return F.expr(f"array({sums})").alias(array_col)


def history_start_date(settings: Settings) -> Column:
    """Return the earliest cycle start date to include when building curves."""
    if settings.lookback_months is None:
        return F.expr(f"DATE '{date.min}'")
    return F.add_months(F.lit(settings.as_of), -settings.lookback_months)


def filter_curve_history(usage: DataFrame, settings: Settings) -> DataFrame:
    """Return the closed cycles used to build curves, limited to the lookback window if set."""
    return usage.filter("is_closed").filter(
        F.col("cycle_start_date") >= history_start_date(settings)
    )


def aggregate_curve_totals(
    usage: DataFrame, cycle_days: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count cycles and sum their ``booked`` arrays, grouped by segment and the ``by`` columns.

    The totals are integers, so they are independent of row order and can be updated incrementally.
    """
    return usage.groupBy(*SEGMENT_KEYS, *by).agg(
        F.count("*").alias("n_closed_cycles"), sum_daily_arrays("booked", cycle_days)
    )


def merge_totals(totals: DataFrame, cycle_days: int) -> DataFrame:
    """Sum partial results of ``aggregate_curve_totals`` into one row per segment."""
    return totals.groupBy(*SEGMENT_KEYS).agg(
        F.sum("n_closed_cycles").alias("n_closed_cycles"),
        sum_daily_arrays("booked", cycle_days),
    )


def mean_share_sql(hundredths: str, n_cycles: str) -> str:
    """Return SQL for the mean share of plan hours booked; null for a null or zero-hour plan."""
    return f"try_divide({hundredths}, 100D * {n_cycles} * plan_hours)"


def build_curves_from_totals(totals: DataFrame) -> DataFrame:
    """Replace the ``booked`` totals with ``curve``, the mean share of plan hours booked by day."""
    curve = F.expr(
        f"transform(booked, total -> {mean_share_sql('total', 'n_closed_cycles')})"
    )
    return totals.withColumn("curve", curve).drop("booked")


def build_segment_curves(usage: DataFrame, settings: Settings) -> DataFrame:
    """Return one row with ``n_closed_cycles`` and ``curve`` for each segment that has history."""
    return build_curves_from_totals(
        aggregate_curve_totals(
            filter_curve_history(usage, settings), settings.cycle_days
        )
    )


def explode_curves_by_day(curves: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode curves into the published format, with one row per segment and day."""
    return curves.selectExpr("*", "posexplode(curve) AS (day, avg_pct_booked)").select(
        *by,
        *SEGMENT_KEYS,
        F.expr("CAST(day AS bigint) AS day_in_cycle"),
        "n_closed_cycles",
        "avg_pct_booked",
        surrogate_key(*SEGMENT_KEYS, "day").alias("segment_day_key"),
    )


def collect_curves_by_segment(daily_curves: DataFrame) -> DataFrame:
    """Collect daily rows into one array per segment; the inverse of ``explode_curves_by_day``."""
    return (
        daily_curves.groupBy(*SEGMENT_KEYS, "n_closed_cycles")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(day_in_cycle, avg_pct_booked))) AS days"
            )
        )
        .selectExpr(*SEGMENT_KEYS, "n_closed_cycles", "days.avg_pct_booked AS curve")
    )


def join_segment_values(
    cycles: DataFrame, segment_values: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join per-segment values, such as the curve, to cycles.

    Cycles with no matching segment or a null plan get nulls. The broadcast is safe at any data
    volume: plan sizes are 16-bit integers, so there are at most 131,074 segments.
    """
    return cycles.join(F.broadcast(segment_values), [*SEGMENT_KEYS, *by], "left")
