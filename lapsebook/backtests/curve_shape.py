"""Burn curve diagnostics: drift over time and spread across payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.functions.dates import truncate_to_month
from lapsebook.operators.curves import (
    SEGMENT_KEYS,
    join_segment_values,
    aggregate_curve_totals,
    build_curves_from_totals,
    merge_totals,
)
from lapsebook.operators.ordered import OrderedGroups, total
from lapsebook.plans.models import Models
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.scratch import materialize
from lapsebook.sources.tables import Locations

PERCENTILES = {"p10": "0.1", "p50": "0.5", "p90": "0.9"}


def _load_closed_usage(
    spark: SparkSession, data: Locations, settings: Settings
) -> DataFrame:
    return Models.load(spark, data, settings).usage.filter(
        "is_closed AND plan_hours > 0"
    )


def burn_curve_drift(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how far each start month's curve deviates from its segment's all-time curve."""
    closed_df = _load_closed_usage(spark, data, settings).withColumn(
        "start_month", truncate_to_month("cycle_start")
    )
    monthly_totals_df = aggregate_curve_totals(
        closed_df, settings.cycle_days, by=["start_month"]
    )
    overall_curves_df = build_curves_from_totals(
        merge_totals(monthly_totals_df, settings.cycle_days)
    )
    baseline_df = overall_curves_df.selectExpr(*SEGMENT_KEYS, "curve AS usual")
    return (
        join_segment_values(build_curves_from_totals(monthly_totals_df), baseline_df)
        .withColumn(
            "gaps", F.expr("zip_with(curve, usual, (own, other) -> own - other)")
        )
        .selectExpr(
            *SEGMENT_KEYS,
            "start_month",
            "n_closed_cycles",
            "element_at(curve, -1) AS final_pct_booked",
            "element_at(gaps, -1) AS final_gap",
            "array_max(transform(gaps, gap -> abs(gap))) AS max_abs_gap",
        )
    )


def _weighted_percentile(fraction: str) -> Column:
    """Compute a percentile over rows weighted by ``n``, interpolating between adjacent ranks."""
    position = f"({fraction} * (n_below + n + n_above - 1))"
    lower_rank = f"floor({position})"

    def share_at_rank_sql(rank: str) -> str:
        return f"max(IF({rank} - n_below BETWEEN 0 AND n - 1, share, NULL))"

    low = share_at_rank_sql(lower_rank)
    high = share_at_rank_sql(f"ceil({position})")
    return F.expr(f"{low} + ({high} - {low}) * max(double({position} - {lower_rank}))")


def burn_curve_spread(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute unused and fully booked rates and booked-share percentiles per segment and day.

    Booked hours have low cardinality, so exact percentiles are computed from a histogram that is
    pre-aggregated before the shuffle. This avoids collecting or sorting each group's payments.
    """
    group_keys = (*SEGMENT_KEYS, "day")
    histogram_df = materialize(
        _load_closed_usage(spark, data, settings)
        .selectExpr(*SEGMENT_KEYS, "posexplode(booked) AS (day, hundredths)")
        .groupBy(*group_keys, "hundredths")
        .agg(F.count("*").alias("n")),
        "share-histogram",
    )
    groups = OrderedGroups(histogram_df, *group_keys)
    cumulative_df = groups.over_earlier(
        histogram_df, ["hundredths"], n_below=total(F.col("n"))
    )
    return (
        groups.over_later(cumulative_df, ["hundredths"], n_above=total(F.col("n")))
        .withColumn("share", F.expr("hundredths / (100D * plan_hours)"))
        .groupBy(*SEGMENT_KEYS, F.expr("bigint(day)").alias("day_in_cycle"))
        .agg(
            F.expr("sum(n) AS n_closed_cycles"),
            F.expr("sum(IF(share <= 0, n, 0)) / sum(n) AS idle_share"),
            F.expr("sum(IF(share >= 1, n, 0)) / sum(n) AS full_share"),
            *(
                _weighted_percentile(fraction).alias(name)
                for name, fraction in PERCENTILES.items()
            ),
        )
    )
