"""Evaluate estimates against actual breakage. Error is defined as estimate minus actual."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.backtests.history import build_point_in_time_estimates
from lapsebook.functions.dates import truncate_to_month
from lapsebook.functions.revenue import LINEAR, SEGMENT
from lapsebook.operators.curves import SEGMENT_KEYS
from lapsebook.operators.mart import daily_positions
from lapsebook.plans.models import Models
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.schemas import STUDENT_LABEL_COLUMNS
from lapsebook.sources.scratch import materialize
from lapsebook.sources.tables import Locations

ESTIMATE_COLUMNS = {
    LINEAR: "estimated_breakage_linear_usd",
    SEGMENT: "estimated_breakage_segment_usd",
}

HISTORY_THRESHOLDS = (1, 5, 10, 20, 50, 100, 500)

# Grouping columns for each segmentation scheme.
SEGMENTATION_SCHEMES = {
    "none": (),
    "plan": ("plan_hours",),
    "plan_renewal": SEGMENT_KEYS,
    **{label: (*SEGMENT_KEYS, label) for label in STUDENT_LABEL_COLUMNS},
}


def _error_metrics(estimate_sql: str) -> list[Column]:
    error_sql = f"{estimate_sql} - actual"
    return [
        F.expr(f"avg(abs({error_sql})) AS mae_usd"),
        F.expr(f"avg({error_sql}) AS bias_usd"),
    ]


def score_methods(
    daily_df: DataFrame, estimate_columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean absolute error and bias per method and cycle day in a single pass."""
    scores = (
        F.struct(F.lit(method).alias("method"), *_error_metrics(column))
        for method, column in estimate_columns.items()
    )
    return (
        daily_df.groupBy(*by, "day_in_cycle")
        .agg(F.count("*").alias("n_payments"), F.array(*scores).alias("scores"))
        .selectExpr("*", "inline(scores)")
        .select(*by, "method", "day_in_cycle", "n_payments", "mae_usd", "bias_usd")
    )


def estimator_backtest(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score both methods in-sample, on the closed cycles that the curves were fitted to."""
    daily_df = Models.load(spark, data, settings).daily
    return score_methods(daily_df.filter("actual IS NOT NULL"), ESTIMATE_COLUMNS)


def _load_historical_estimates(
    spark: SparkSession, data: Locations, settings: Settings
) -> DataFrame:
    history_df = build_point_in_time_estimates(Models.load(spark, data, settings))
    return history_df.filter("NOT is_closed AND actual IS NOT NULL")


def walk_forward_backtest(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score point-in-time estimates by month, using curves fitted to earlier cycles only."""
    daily_df = _load_historical_estimates(spark, data, settings)
    return score_methods(
        daily_df.withColumn("snapshot_month", truncate_to_month("snapshot_date")),
        {**ESTIMATE_COLUMNS, "chosen": "breakage_usd"},
        by=["snapshot_month"],
    )


def min_history_sweep(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    thresholds: Sequence[int] = HISTORY_THRESHOLDS,
) -> DataFrame:
    """Compute the error of historical estimates for each ``min_closed_cycles`` threshold."""

    def build_threshold_metrics(threshold: int) -> Column:
        has_enough_history = f"n_closed_cycles >= {threshold}"
        estimate_sql = f"IF({has_enough_history}, {ESTIMATE_COLUMNS[SEGMENT]}, {ESTIMATE_COLUMNS[LINEAR]})"
        return F.struct(
            F.lit(threshold).alias("min_closed_cycles"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({has_enough_history}) AS n_segment_rows"),
            *_error_metrics(estimate_sql),
        )

    sweep = F.array(*map(build_threshold_metrics, thresholds)).alias("sweep")
    return (
        _load_historical_estimates(spark, data, settings)
        .select(sweep)
        .selectExpr("inline(sweep)")
    )


def _segment_struct_sql(scheme: str, columns: Sequence[str]) -> str:
    values_sql = ", ".join(f"CAST({column} AS string)" for column in columns)
    return f"struct('{scheme}' AS scheme, CAST(array({values_sql}) AS array<string>) AS segment)"


def segmentation_backtest(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    trained_until: date | None = None,
) -> DataFrame:
    """Compare segmentation schemes by training on earlier cycles and scoring on later ones."""
    cutoff = F.lit(trained_until or settings.training_cutoff)
    models = Models.load(spark, data, settings)
    labelled_df = models.labelled_cycles.filter("plan_hours > 0")
    settled_df = materialize(models.settled_of(labelled_df), "settled")
    schemes_sql = ", ".join(
        _segment_struct_sql(scheme, columns)
        for scheme, columns in SEGMENTATION_SCHEMES.items()
    )
    segmented_df = settled_df.selectExpr("*", f"inline(array({schemes_sql}))")

    days = range(settings.cycle_days + 1)
    shares_sql = ", ".join(f"avg(booked[{day}] / (100D * plan_hours))" for day in days)
    # Labels are free text, so the number of curves is unbounded. Materializing them gives Spark
    # size statistics, so it broadcasts them only if they are small.
    curves_df = materialize(
        segmented_df.filter(F.col("close_date") <= cutoff)
        .groupBy("scheme", "segment")
        .agg(
            F.count("*").alias("n_closed_cycles"),
            F.expr(f"array({shares_sql}) AS curve"),
        ),
        "scheme-curves",
    )
    holdout_df = segmented_df.filter(F.col("cycle_start_date") > cutoff)
    return (
        daily_positions(
            holdout_df.join(curves_df, ["scheme", "segment"], "left"), settings
        )
        .groupBy("scheme", "day_in_cycle")
        .agg(
            F.count("*").alias("n_payments"),
            F.count_if(F.col("method_used") == LINEAR).alias("n_linear"),
            *_error_metrics("estimated_breakage_usd"),
        )
    )
