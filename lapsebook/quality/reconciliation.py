"""Reconciliation of bookings that the mart excludes or counts more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsebook.frames import union_all
from lapsebook.functions.amounts import HOURS_TYPE, sum_or_zero, to_hours
from lapsebook.functions.dates import to_calendar_date, truncate_to_month
from lapsebook.operators.assignment import (
    aggregate_simultaneous_bookings,
    count_covering_cycles,
)
from lapsebook.operators.progress import explode_monthly_usage
from lapsebook.plans.models import Models
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.scratch import materialize
from lapsebook.sources.tables import Locations

_ORPHAN_REASON_SQL = """
CASE WHEN student_id IS NULL THEN 'no_student'
     WHEN booked_at IS NULL THEN 'no_time'
     WHEN first_start IS NULL THEN 'never_paid'
     WHEN booked_at < first_start THEN 'before_first_cycle'
     WHEN gap.resumed_at IS NOT NULL THEN 'between_cycles'
     WHEN gap IS NOT NULL THEN 'after_last_cycle' END
"""


def find_coverage_gaps(cycles: DataFrame) -> DataFrame:
    """Return each student's ``first_start`` and ``gaps``, the later intervals no cycle covers.

    Cycles with the same start date cannot have a gap between them, so they are aggregated first.
    This leaves each student at most one row per date and one gap per cycle length, regardless of
    the number of payments.
    """
    student_window = Window.partitionBy("student_id").orderBy("cycle_start_date")
    gap = (
        "struct(latest.cycle_end_exclusive AS ended_at, resumed_at, latest.payment_id)"
    )
    is_gap = "resumed_at IS NULL OR resumed_at > latest.cycle_end_exclusive"
    return (
        cycles.filter("student_id IS NOT NULL AND cycle_start IS NOT NULL")
        .groupBy("student_id", "cycle_start_date")
        .agg(
            F.min("cycle_start").alias("earliest"),
            F.expr("max(struct(cycle_end_exclusive, payment_id)) AS latest"),
        )
        .withColumn("resumed_at", F.lead("earliest").over(student_window))
        .groupBy("student_id")
        .agg(
            F.min("earliest").alias("first_start"),
            F.expr(f"collect_list(IF({is_gap}, {gap}, NULL)) AS gaps"),
        )
    )


def classify_orphan_lessons(lessons: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return bookings that match no cycle, with the reason and the preceding cycle, if any."""
    contains_booking = (
        "g -> g.ended_at <= booked_at AND coalesce(booked_at < g.resumed_at, true)"
    )
    return (
        lessons.join(
            materialize(find_coverage_gaps(cycles), "gaps"), "student_id", "left"
        )
        .withColumn("gap", F.expr(f"explode_outer(filter(gaps, {contains_booking}))"))
        .select(
            *lessons.columns,
            F.expr(_ORPHAN_REASON_SQL).alias("reason"),
            F.expr("gap.payment_id AS previous_payment_id"),
            F.datediff(to_calendar_date("booked_at"), to_calendar_date("gap.ended_at"))
            .cast("bigint")
            .alias("days_after_close"),
        )
        .filter("reason IS NOT NULL")
    )


def orphan_lessons(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify every booking that matches no cycle and therefore generates no revenue."""
    models = Models.load(spark, data, settings)
    return classify_orphan_lessons(models.lessons, models.intervals)


def reconcile_hours(models: Models) -> DataFrame:
    """Return monthly staged, orphan, extra and future hours alongside the mart's reported hours.

    Staged - orphan + extra - future should equal reported. The two sides are computed
    independently, so comparing them is a meaningful check.
    """
    settings = models.settings
    coverage = count_covering_cycles(
        aggregate_simultaneous_bookings(models.lessons),
        models.payments,
        [settings.cycle_days],
        models.timelines,
    )
    multipliers = {
        "staged_hours": "1",
        "orphan_hours": "IF(n_cycles[0] = 0, 1, 0)",
        "extra_hours": "greatest(n_cycles[0] - 1, 0)",
        "future_hours": f"IF(CAST(booked_at AS date) > DATE '{settings.as_of}', n_cycles[0], 0)",
    }
    staged = coverage.groupBy(
        truncate_to_month("booked_at").alias("booking_month")
    ).agg(
        *(
            to_hours(F.expr(f"sum(hundredths * {multiplier})")).alias(name)
            for name, multiplier in multipliers.items()
        )
    )
    reported = explode_monthly_usage(
        models.with_booked(models.intervals), settings.as_of
    ).selectExpr("month AS booking_month", "hours_in_month AS reported_hours")
    return (
        union_all([staged, reported])
        .groupBy("booking_month")
        .agg(
            *(
                sum_or_zero(name, HOURS_TYPE).alias(name)
                for name in (*multipliers, "reported_hours")
            ),
            F.count("staged_hours").alias("has_bookings"),
        )
        .filter("has_bookings > 0")
        .drop("has_bookings")
    )


def hours_reconciliation(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile booked hours between staging and the mart by month."""
    return reconcile_hours(Models.load(spark, data, settings))
