"""What-if analysis of the revenue impact of alternative cycle lengths and grace periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.frames import create_literal_df, union_all
from lapsebook.functions.amounts import (
    BREAKAGE_TYPE,
    COMMISSION_TYPE,
    HOURS_TYPE,
    sum_or_zero,
    to_hours,
)
from lapsebook.operators.assignment import (
    aggregate_simultaneous_bookings,
    count_covering_cycles,
)
from lapsebook.operators.curves import (
    join_segment_values,
    filter_curve_history,
    aggregate_curve_totals,
    build_curves_from_totals,
)
from lapsebook.operators.cycles import close_date, flag_closed
from lapsebook.operators.mart import compute_commission, build_current_snapshots
from lapsebook.operators.usage import (
    join_booked_hours,
    aggregate_booked_hours,
    explode_cycle_lengths,
)
from lapsebook.plans.models import Models
from lapsebook.quality.reconciliation import classify_orphan_lessons
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.tables import Locations

CYCLE_LENGTHS = (14, 21, 28, 30, 35)
GRACE_PERIODS = (1, 3, 7, 14)

CYCLE_LENGTH_COLUMN = "cycle_length_days"


def _get_positions_by_length(models: Models, lengths: Sequence[int]) -> DataFrame:
    """Return each payment's current position per cycle length, joining the bookings only once."""
    booked_df = aggregate_booked_hours(models.payments, models.lessons, *lengths)
    exploded_df = explode_cycle_lengths(
        join_booked_hours(models.cycles, booked_df, *lengths), lengths
    )
    usage_df = flag_closed(exploded_df, models.settings.as_of)
    totals_df = aggregate_curve_totals(
        filter_curve_history(usage_df, models.settings),
        max(lengths),
        by=[CYCLE_LENGTH_COLUMN],
    )
    with_curves_df = join_segment_values(
        usage_df, build_curves_from_totals(totals_df), by=[CYCLE_LENGTH_COLUMN]
    )
    return build_current_snapshots(with_curves_df, models.settings)


def _get_coverage_by_length(models: Models, lengths: Sequence[int]) -> DataFrame:
    """Count the cycles that cover each booking, per cycle length."""
    bookings_df = aggregate_simultaneous_bookings(models.lessons)
    coverage_df = count_covering_cycles(
        bookings_df, models.payments, lengths, models.timelines
    )
    counts_by_length = F.map_from_arrays(F.lit(list(lengths)), "n_cycles")
    return coverage_df.select(
        "n_lessons", F.explode(counts_by_length).alias(CYCLE_LENGTH_COLUMN, "n_cycles")
    )


def cycle_length_sweep(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    lengths: Sequence[int] = CYCLE_LENGTHS,
) -> DataFrame:
    """Compute revenue, orphaned bookings and double-counted bookings for each cycle length."""
    models = Models.load(spark, data, settings)
    revenue_df = (
        _get_positions_by_length(models, lengths)
        .groupBy(CYCLE_LENGTH_COLUMN)
        .agg(
            F.expr("count_if(is_closed) AS n_closed"),
            F.expr("count_if(NOT is_closed) AS n_open"),
            F.expr("sum(commission_revenue_usd) AS commission_revenue_usd"),
            F.expr("sum(breakage_usd) AS breakage_usd"),
        )
    )
    coverage_df = (
        _get_coverage_by_length(models, lengths)
        .groupBy(CYCLE_LENGTH_COLUMN)
        .agg(
            F.expr("sum(IF(n_cycles = 0, n_lessons, 0)) AS n_orphan_lessons"),
            F.expr("sum(IF(n_cycles > 1, n_lessons, 0)) AS n_shared_lessons"),
        )
    )
    lengths_df = create_literal_df(
        spark,
        [{CYCLE_LENGTH_COLUMN: length} for length in lengths],
        f"{CYCLE_LENGTH_COLUMN} int",
    )
    combined_df = union_all([revenue_df, coverage_df, lengths_df])
    return combined_df.groupBy(CYCLE_LENGTH_COLUMN).agg(
        *(
            sum_or_zero(name, sql_type).alias(name)
            for name, sql_type in combined_df.drop(CYCLE_LENGTH_COLUMN).dtypes
        )
    )


def grace_period_sweep(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    periods: Sequence[int] = GRACE_PERIODS,
) -> DataFrame:
    """Compute the cost of letting expired hours cover bookings made during a grace period.

    Only orphaned bookings count, capped at the expired hours. All grace periods are compared on
    the same cycles: those whose longest grace period has ended by the reporting date. Bookings
    after that date therefore never count.
    """
    models = Models.load(spark, data, settings)
    eligible_cycles_df = models.intervals.filter(
        close_date() <= F.lit(settings.as_of) - max(periods)
    )
    late_bookings_df = (
        classify_orphan_lessons(models.lessons, models.intervals)
        .withColumn("grace_days", F.explode(F.lit(list(periods))))
        .filter("days_after_close <= grace_days")
        .groupBy(F.col("previous_payment_id").alias("payment_id"), "grace_days")
        .agg(sum_or_zero("hours_booked", HOURS_TYPE).alias("late_hours"))
    )
    expired_hours = F.col("plan_hours") - to_hours(F.array_max("booked"))
    recovered_df = (
        late_bookings_df.join(models.settled_of(eligible_cycles_df), "payment_id")
        .withColumn("hours", F.least("late_hours", expired_hours))
        .filter("hours > 0")
    )
    hours = F.col("hours")
    price = F.col("price_per_hour_usd")
    periods_df = create_literal_df(
        spark, [{"grace_days": days} for days in periods], "grace_days int"
    )
    return (
        union_all([recovered_df, periods_df])
        .groupBy("grace_days")
        .agg(
            F.count("hours").alias("n_payments"),
            sum_or_zero(hours, HOURS_TYPE).alias("rescued_hours"),
            sum_or_zero(hours * price, BREAKAGE_TYPE).alias("breakage_lost_usd"),
            sum_or_zero(compute_commission(hours), COMMISSION_TYPE).alias(
                "commission_gained_usd"
            ),
        )
    )
