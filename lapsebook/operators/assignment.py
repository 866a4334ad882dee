"""Assign bookings to billing cycles. Bookings reference a student but not a payment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsebook.frames import prevent_filter_pushdown, union_all
from lapsebook.functions.amounts import to_hundredths
from lapsebook.functions.dates import to_calendar_date, add_days, period_index
from lapsebook.operators.ordered import OrderedGroups, total

LESSON_CYCLE_COLUMNS = (
    "lesson_id",
    "student_id",
    "booked_at",
    "booked_date",
    "hours_booked",
    "payment_id",
)


def join_cycles(
    lessons: DataFrame, cycles: DataFrame, cycle_days: int, how: str
) -> DataFrame:
    """Join bookings to the same student's cycles where ``start <= booked_at < end``.

    This range join bins time into periods of one cycle length. A booking falls in one period and
    a cycle in two, so an equi-join on student and period finds each pair exactly once, compares a
    booking only with nearby cycles and distributes a large account across periods. No downstream
    step relies on the partitioning, so adaptive execution can split partitions that remain skewed.
    """
    first_period = period_index("cycle_start", cycle_days)
    cycle_periods = cycles.withColumnRenamed("student_id", "_payer").withColumn(
        "_period", F.explode(F.array(first_period, first_period + 1))
    )
    bookings = prevent_filter_pushdown(lessons, "booked_at").withColumn(
        "_booked_period", period_index("booked_at", cycle_days)
    )
    condition = F.expr(
        "student_id = _payer AND _booked_period = _period"
        " AND booked_at >= cycle_start AND booked_at < cycle_end_exclusive"
    )
    return bookings.join(cycle_periods, condition, how).drop(
        "_payer", "_period", "_booked_period"
    )


def filter_cycles_with_bookings(
    cycles: DataFrame, lessons: DataFrame, cycle_days: int
) -> DataFrame:
    """Return the cycles that contain at least one booking, without joining individual bookings.

    Cycles and periods have the same length, so a cycle that contains any of a period's bookings
    must contain the first or the last.
    """
    booking_bounds = (
        prevent_filter_pushdown(lessons, "booked_at")
        .withColumn("_period", period_index("booked_at", cycle_days))
        .groupBy(F.col("student_id").alias("_booker"), "_period")
        .agg(F.min("booked_at").alias("_first"), F.max("booked_at").alias("_last"))
        .withColumn("_start_period", F.expr("explode(array(_period - 1, _period))"))
    )
    overlaps = F.expr(
        "student_id = _booker AND cycle_start <= _last AND cycle_end_exclusive > _first"
    )
    period_matches = period_index("cycle_start", cycle_days) == F.col("_start_period")
    return cycles.join(booking_bounds, overlaps & period_matches, "left_semi")


def lesson_cycles(
    lessons: DataFrame, cycles: DataFrame, cycle_days: int, how: str = "left"
) -> DataFrame:
    """Return one row per booking and matching cycle.

    By default, unmatched bookings are kept with a null ``payment_id``.
    """
    intervals = cycles.select(
        "payment_id", "student_id", "cycle_start", "cycle_end_exclusive"
    )
    return (
        join_cycles(lessons, intervals, cycle_days, how)
        .withColumn("booked_date", to_calendar_date("booked_at"))
        .select(*LESSON_CYCLE_COLUMNS)
    )


def aggregate_simultaneous_bookings(lessons: DataFrame) -> DataFrame:
    """Aggregate bookings by student and timestamp into ``n_lessons`` and total ``hundredths``."""
    return lessons.groupBy("student_id", "booked_at").agg(
        F.count("*").alias("n_lessons"),
        F.sum(to_hundredths("hours_booked")).alias("hundredths"),
    )


def build_student_timelines(payments: DataFrame, lessons: DataFrame) -> OrderedGroups:
    """Build per-student ordered groups, sized by the combined number of payments and bookings."""
    student_ids = payments.select("student_id").union(lessons.select("student_id"))
    return OrderedGroups(student_ids, "student_id")


def count_covering_cycles(
    bookings: DataFrame,
    payments: DataFrame,
    cycle_lengths: Sequence[int],
    student_groups: OrderedGroups,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``n_cycles``, the number of cycles that contain the booking for each cycle length.

    Instead of joining bookings to cycles, this takes a running sum of cycle start (+1) and end
    (-1) events per student. ``tie_breakers`` lists the columns that uniquely order a student's
    simultaneous bookings, if there are any.
    """
    delta_cols = [f"_step_{index}" for index in range(len(cycle_lengths))]
    start = F.struct(
        F.expr("payment_at AS booked_at"), *(F.lit(1).alias(c) for c in delta_cols)
    )
    ends = (
        F.struct(
            add_days("payment_at", length).alias("booked_at"),
            *(F.lit(-1 if c == target_col else 0).alias(c) for c in delta_cols),
        )
        for length, target_col in zip(cycle_lengths, delta_cols)
    )
    cycle_events = payments.filter(
        "student_id IS NOT NULL AND payment_at IS NOT NULL"
    ).select(
        "student_id",
        F.expr("coalesce(payment_id, 0) AS _edge"),
        F.inline(F.array(start, *ends)),
    )
    # Cycle events sort before simultaneous bookings, making starts inclusive and ends exclusive.
    running_totals = student_groups.over_earlier(
        union_all([bookings, cycle_events]),
        ["booked_at", "_edge IS NULL", "_edge", *tie_breakers],
        **{f"{c}_sum": total(F.col(c)) for c in delta_cols},
    )
    return running_totals.filter("_edge IS NULL").select(
        *bookings.columns, F.array(*(f"{c}_sum" for c in delta_cols)).alias("n_cycles")
    )
