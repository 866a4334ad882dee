"""Point-in-time reconstruction of past reports, without look-ahead bias."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsebook.operators.curves import (
    SEGMENT_KEYS,
    aggregate_curve_totals,
    mean_share_sql,
)
from lapsebook.operators.cycles import close_date
from lapsebook.operators.mart import add_revenue, add_settlement_columns
from lapsebook.operators.progress import explode_daily_usage
from lapsebook.plans.models import Models, positions_on
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.scratch import materialize
from lapsebook.sources.tables import Locations

COHORT_KEYS = (*SEGMENT_KEYS, "cycle_start_date")


def build_point_in_time_curves(usage_df: DataFrame, cycle_days: int) -> DataFrame:
    """Build ``known``, the curve as of each cycle day, per cohort (segment and start date).

    A cohort updates the curve on its close date and looks it up on each day of its cycle. Update
    and lookup events share one window partition per segment and cycle day, so a running total
    avoids rebuilding the curve for each date. Partition size is bounded by the number of dates.
    """
    cohort_days_df = aggregate_curve_totals(
        usage_df, cycle_days, by=["cycle_start_date"]
    ).selectExpr(
        *COHORT_KEYS,
        "n_closed_cycles AS n",
        f"booked[{cycle_days}] AS by_close",
        "posexplode(booked) AS (day, by_today)",
    )
    events_df = cohort_days_df.withColumn(
        "consults", F.expr("explode(array(false, true))")
    )
    event_window = Window.partitionBy(*SEGMENT_KEYS, "day").orderBy(
        F.expr(f"cycle_start_date + IF(consults, day, {cycle_days})"), "consults"
    )
    running_totals = {
        name: F.sum(F.expr(f"IF(consults, NULL, {name})")).over(event_window)
        for name in ("n", "by_today", "by_close")
    }
    curve_point_sql = (
        f"struct(day, n AS n_closed_cycles, {mean_share_sql('by_today', 'n')} AS pct_booked_today,"
        f" {mean_share_sql('by_close', 'n')} AS pct_booked_final)"
    )
    return (
        events_df.withColumns(running_totals)
        .filter("consults")
        .groupBy(*COHORT_KEYS)
        .agg(F.expr(f"sort_array(collect_list({curve_point_sql})) AS known"))
    )


def build_point_in_time_estimates(models: Models) -> DataFrame:
    """Build daily point-in-time estimates for each dated payment, alongside the final actual."""
    settings = models.settings
    dated_usage_df = materialize(
        models.usage.filter("cycle_start IS NOT NULL"), "usage"
    )
    curves_df = materialize(
        build_point_in_time_curves(dated_usage_df, settings.cycle_days), "known-curves"
    )
    usage_df = add_settlement_columns(dated_usage_df, settings).join(
        curves_df, [*COHORT_KEYS], "left"
    )
    curve_fields = ("n_closed_cycles", "pct_booked_today", "pct_booked_final")
    daily_df = explode_daily_usage(usage_df, settings).withColumns(
        {
            **{name: F.expr(f"known[day].{name}") for name in curve_fields},
            "is_closed": F.col("day") == settings.cycle_days,
        }
    )
    return add_revenue(daily_df, settings)


def as_reported_history(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconstruct each day's report for every payment, using curves from cycles closed by then."""
    return build_point_in_time_estimates(Models.load(spark, data, settings)).select(
        "payment_id",
        "snapshot_date",
        "day_in_cycle",
        "is_closed",
        "hours_booked_to_date",
        "n_closed_cycles",
        "method_used",
        "estimated_breakage_linear_usd",
        "estimated_breakage_segment_usd",
        "breakage_usd",
    )


def breakage_restatement(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    since: date | None = None,
) -> DataFrame:
    """Compute each payment's change in reported breakage since a date (default: last month end)."""
    since = since or settings.month_ends(1)[0]
    usage_df = Models.load(spark, data, settings).usage

    def get_breakage_as_of(as_of: date, output_column: str) -> DataFrame:
        positions_df = positions_on(usage_df, settings, as_of).filter(
            close_date() > F.lit(since)
        )
        return positions_df.withColumnRenamed("breakage_usd", output_column)

    before_df = get_breakage_as_of(since, "breakage_before_usd").select(
        "payment_id", "breakage_before_usd"
    )
    movement = (
        F.when(F.col("cycle_start_date") > F.lit(since), "new")
        .when(F.col("is_closed"), "settled")
        .otherwise("reestimated")
    )
    change = F.expr(
        "coalesce(breakage_after_usd, 0) - coalesce(breakage_before_usd, 0)"
    )
    return (
        get_breakage_as_of(settings.as_of, "breakage_after_usd")
        .join(before_df, "payment_id", "left")
        .select(
            "payment_id",
            movement.alias("movement"),
            "breakage_before_usd",
            "breakage_after_usd",
            change.alias("change_usd"),
        )
    )
