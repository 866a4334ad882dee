"""Approximate reports that trade a documented error for shuffling only sketches or samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsebook.frames import prevent_filter_pushdown
from lapsebook.functions.dates import to_calendar_date, truncate_to_month
from lapsebook.operators.curves import (
    SEGMENT_KEYS,
    join_segment_values,
    filter_curve_history,
    aggregate_curve_totals,
    explode_curves_by_day,
    build_curves_from_totals,
)
from lapsebook.operators.usage import join_booked_hours, aggregate_booked_hours
from lapsebook.plans.models import Models
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.scratch import materialize
from lapsebook.sources.tables import Locations

# 2**14 registers give a distinct count a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / 2,000.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}

# With this many counters, the frequent-items sketch's error is under 0.05% of the input row count.
TRACKED_ACCOUNTS = 10_000
FREQUENCY_ERROR = 0.0005

# Number of leading hash bits used to bucket and prefilter rows when sampling.
BUCKET_BITS = 16


def _load_dated_bookings(spark: SparkSession, data: Locations) -> DataFrame:
    lessons = prevent_filter_pushdown(Models.load(spark, data).lessons, "booked_at")
    return lessons.filter("student_id IS NOT NULL AND booked_at IS NOT NULL")


def approx_active_students(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each booking date, estimate the distinct students who booked in the last cycle length.

    Builds one HyperLogLog sketch per day, then unions the daily sketches in each rolling window.
    """
    return (
        _load_dated_bookings(spark, data)
        .groupBy(to_calendar_date("booked_at").alias("own_date"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("student_id", HLL_PRECISION).alias("seen"),
        )
        .withColumn("age", F.expr(f"explode(sequence(0, {settings.cycle_days - 1}))"))
        .groupBy(F.expr("own_date + age").alias("booked_date"))
        .agg(
            F.sum("n").alias("n_lessons"),
            F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("active_students"),
            F.min("age").alias("days_since_booking"),
        )
        .filter("days_since_booking = 0")
        .drop("days_since_booking")
    )


def heavy_booking_accounts(
    spark: SparkSession, data: Locations, share: float = 0.01
) -> DataFrame:
    """Find accounts with at least ``share`` of a month's bookings, e.g. shared or placeholder ones.

    Uses a single pass with one frequent-items sketch per month. There are no false negatives, but
    an account that falls short by up to 0.1% of the month's bookings may be included.
    """
    if share <= 2 * FREQUENCY_ERROR:
        raise ValueError(f"share must be above {2 * FREQUENCY_ERROR}, not {share}")
    threshold = share - FREQUENCY_ERROR
    top_k_sql = (
        f"approx_top_k(student_id, {math.ceil(2 / threshold)}, {TRACKED_ACCOUNTS})"
    )
    return (
        _load_dated_bookings(spark, data)
        .groupBy(truncate_to_month("booked_at").alias("booking_month"))
        .agg(F.count("*").alias("month_lessons"), F.expr(top_k_sql).alias("accounts"))
        .selectExpr("*", "inline(accounts) AS (student_id, estimated_lessons)")
        .filter(F.col("estimated_lessons") >= F.col("month_lessons") * threshold)
        .select("booking_month", "student_id", "month_lessons", "estimated_lessons")
    )


def approx_breakage_quantiles(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper percentiles of settled breakage per payment, by segment.

    The sketch uses floating point, so each quantile is mapped back to an exact decimal amount.
    """
    settled = Models.load(spark, data, settings).settled
    amount = F.col("actual_breakage_usd").cast("double")
    approx_quantiles = settled.groupBy(*SEGMENT_KEYS).agg(
        F.percentile_approx(amount, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "near"
        )
    )
    decimal_quantiles = (
        F.min(
            F.when(amount == F.col("near")[index], F.col("actual_breakage_usd"))
        ).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return (
        join_segment_values(settled, approx_quantiles)
        .groupBy(*SEGMENT_KEYS)
        .agg(F.count("*").alias("n_payments"), *decimal_quantiles)
    )


def sample_per_segment(cycles: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` cycles per segment, adding the segment's total as ``n_in_segment``.

    Selects the cycles with the lowest hashes, so the sample is independent of row order. A
    histogram of the leading hash bits gives the cutoff bucket, and only rows up to it are ranked.
    """
    hashed_cycles = cycles.withColumn("ticket", F.xxhash64("payment_id")).withColumn(
        "lot", F.shiftright("ticket", 64 - BUCKET_BITS)
    )
    segment_window = Window.partitionBy(*SEGMENT_KEYS)
    bucket_cutoffs = (
        hashed_cycles.groupBy(*SEGMENT_KEYS, "lot")
        .agg(F.count("*").alias("n"))
        .withColumn(
            "n_before", F.sum("n").over(segment_window.orderBy("lot")) - F.col("n")
        )
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.sum("n").alias("n_in_segment"),
            F.expr(f"max(IF(n_before < {size}, lot, NULL)) AS last_lot"),
        )
    )
    return (
        join_segment_values(hashed_cycles, bucket_cutoffs)
        .filter("lot <= last_lot")
        .withColumn(
            "place", F.row_number().over(segment_window.orderBy("ticket", "payment_id"))
        )
        .filter(F.col("place") <= size)
        .select(*cycles.columns, "n_in_segment")
    )


def sampled_burn_curves(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    size: int = 2_000,
) -> DataFrame:
    """Estimate burn curves from sampled cycles. Sampling first keeps the bookings join small."""
    models = Models.load(spark, data, settings)
    closed_cycles = filter_curve_history(models.cycles, settings).filter(
        "plan_hours > 0"
    )
    sample = materialize(sample_per_segment(closed_cycles, size), "sampled-cycles")
    payments = sample.withColumnRenamed("cycle_start", "payment_at")
    booked = aggregate_booked_hours(payments, models.lessons, settings.cycle_days)
    usage = join_booked_hours(sample, booked, settings.cycle_days)
    curves = build_curves_from_totals(
        aggregate_curve_totals(usage, settings.cycle_days, by=["n_in_segment"])
    )
    return explode_curves_by_day(curves, by=["n_in_segment"]).selectExpr(
        *SEGMENT_KEYS,
        "day_in_cycle",
        "n_in_segment AS n_closed_cycles",
        "n_closed_cycles AS n_sampled",
        "avg_pct_booked",
    )
