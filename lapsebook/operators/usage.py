"""Cycle usage: one row per payment with the payment's full booking history.

The column ``booked`` is an array with an entry per calendar day of the cycle, day 0 to the
closing day: the cumulative hundredths of an hour booked by the end of that day. It does not
depend on the reporting date. Curves, estimates and reports are all derived from it, so joins and
shuffles happen at payment grain and the much larger daily tables are only ever written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsebook.frames import union_all
from lapsebook.functions.amounts import to_hundredths
from lapsebook.functions.dates import (
    to_calendar_date,
    add_days,
    truncate_to_day,
    period_index,
)
from lapsebook.operators.assignment import aggregate_simultaneous_bookings, join_cycles
from lapsebook.operators.cycles import build_cycle_intervals
from lapsebook.operators.ordered import OrderedGroups, total
from lapsebook.operators.skew import large_groups
from lapsebook.sources.scratch import materialize

# Approximate number of overlapping cycles at which running totals become cheaper than a join.
SKEWED_ACCOUNT_PAYMENTS = 100
SKEWED_ACCOUNT_CONF_KEY = "spark.lapsebook.crowdedAccountPayments"


def _conditional_sums(conditions: Sequence[str]) -> Column:
    sums = ", ".join(f"sum(IF({condition}, hundredths, 0))" for condition in conditions)
    return F.expr(f"array({sums})").alias("booked")


def _join_bookings_to_cycles(
    payments: DataFrame, bookings: DataFrame, cycle_days: int
) -> DataFrame:
    """Join each booking to every cycle that contains it and add its ``day`` offset in the cycle."""
    joined = join_cycles(
        bookings, build_cycle_intervals(payments, cycle_days), cycle_days, "inner"
    )
    return joined.withColumn(
        "day", F.datediff(to_calendar_date("booked_at"), "cycle_start_date")
    )


def _sum_bookings(
    payments: DataFrame, lessons: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Join bookings to their cycles and aggregate them before the next shuffle."""
    max_length = max(lengths)
    bookings = lessons.select(
        "student_id", "booked_at", to_hundredths("hours_booked").alias("hundredths")
    )
    day_conditions = [f"day <= {day}" for day in range(max_length)]
    close_conditions = [
        (
            "true"
            if length == max_length
            else f"booked_at < cycle_start + make_dt_interval({length})"
        )
        for length in lengths
    ]
    joined = _join_bookings_to_cycles(payments, bookings, max_length)
    return joined.groupBy("payment_id").agg(
        _conditional_sums(day_conditions + close_conditions)
    )


def _sum_preaggregated_bookings(
    payments: DataFrame, lessons: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Compute the same totals as ``_sum_bookings`` at linear cost, however many cycles overlap.

    Cycles are joined to daily totals instead of bookings. The first and last day are only
    partly inside a cycle; they are corrected from a running total within each student's day.
    """
    max_length = max(lengths)
    measures = ("n_lessons", "hundredths")
    timestamp_totals = materialize(
        aggregate_simultaneous_bookings(lessons).dropna(), "pooled-bookings"
    )
    daily_totals = timestamp_totals.groupBy(
        "student_id", truncate_to_day("booked_at").alias("booked_at")
    ).agg(*(F.sum(name).alias(name) for name in measures))
    n_partitions = payments.sparkSession.sparkContext.defaultParallelism
    repartitioned = payments.repartition(n_partitions, "payment_id")
    day_aligned = repartitioned.withColumn("payment_at", truncate_to_day("payment_at"))
    full_days = _join_bookings_to_cycles(
        day_aligned, materialize(daily_totals, "pooled-days"), max_length
    )

    # ``edge`` is a cycle boundary in days after the payment: 0 at the start, the length at close.
    boundaries = (
        payments.filter("payment_at IS NOT NULL")
        .withColumn("edge", F.explode(F.lit([0, *lengths])))
        .withColumn("booked_at", add_days("payment_at", "edge"))
    )
    timeline = union_all([boundaries, timestamp_totals]).withColumn(
        "booked_date", to_calendar_date("booked_at")
    )
    running_totals = OrderedGroups(timeline, "student_id", "booked_date").over_earlier(
        timeline,
        ["booked_at", "edge IS NULL", "payment_id"],
        **{f"{name}_before": total(F.col(name)) for name in measures},
    )
    corrections = running_totals.filter("edge IS NOT NULL").selectExpr(
        "payment_id",
        "edge",
        "IF(edge = 0, 0, NULL) AS day",
        *(f"IF(edge = 0, -1, 1) * {name}_before AS {name}" for name in measures),
    )
    day_conditions = [f"day <= {day}" for day in range(max_length)]
    close_conditions = [f"day < {length} OR edge = {length}" for length in lengths]
    return (
        union_all([full_days, corrections])
        .groupBy("payment_id")
        .agg(
            _conditional_sums(day_conditions + close_conditions),
            F.sum("n_lessons").alias("n_lessons"),
        )
        .filter("n_lessons > 0")
        .drop("n_lessons")
    )


def find_skewed_accounts(payments: DataFrame, cycle_days: int) -> DataFrame | None:
    """Return students who start very many cycles within one cycle length, or None if none do.

    Joining a skewed account's bookings directly to its cycles would have quadratic cost.
    """
    threshold = int(
        payments.sparkSession.conf.get(
            SKEWED_ACCOUNT_CONF_KEY, str(SKEWED_ACCOUNT_PAYMENTS)
        )
    )
    cycle_starts = payments.filter("student_id IS NOT NULL").withColumn(
        "period", period_index("payment_at", cycle_days)
    )
    skewed_keys = large_groups(cycle_starts, ["student_id", "period"], threshold)
    return None if skewed_keys is None else skewed_keys.drop("period")


def aggregate_booked_hours(
    payments: DataFrame, lessons: DataFrame, *lengths: int
) -> DataFrame:
    """Aggregate staged rows to ``payment_id`` and ``booked``, omitting payments with no bookings.

    With several cycle lengths the array holds the end-of-day totals of the longest cycle, then
    the closing total for each length; ``explode_cycle_lengths`` splits it by length.
    """
    payments = payments.select("payment_id", "student_id", "payment_at")
    skewed_accounts = find_skewed_accounts(payments, max(lengths))
    if skewed_accounts is None:
        return _sum_bookings(payments, lessons, lengths)
    regular_usage = _sum_bookings(
        payments.join(skewed_accounts, "student_id", "left_anti"), lessons, lengths
    )
    skewed_usage = _sum_preaggregated_bookings(
        materialize(
            payments.join(skewed_accounts, "student_id", "left_semi"), "pooled-payments"
        ),
        lessons.join(skewed_accounts, "student_id", "left_semi"),
        lengths,
    )
    return regular_usage.unionByName(materialize(skewed_usage, "pooled-usage"))


def join_booked_hours(cycles: DataFrame, booked: DataFrame, *lengths: int) -> DataFrame:
    """Left-join the ``booked`` array to each cycle, filling with zeros if nothing was booked."""
    zeros_sql = f"array_repeat(0L, {max(lengths) + len(lengths)})"
    return cycles.join(booked, "payment_id", "left").withColumn(
        "booked", F.expr(f"coalesce(booked, {zeros_sql})")
    )


def explode_cycle_lengths(usage: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Explode usage for several lengths into one row per payment and ``cycle_length_days``."""
    closing_total_sql = f"booked[{max(lengths)} + place]"
    return usage.select(
        "*", F.posexplode(F.lit(list(lengths))).alias("place", "cycle_length_days")
    ).withColumns(
        {
            "cycle_end_exclusive": add_days("cycle_start", "cycle_length_days"),
            "booked": F.expr(
                f"concat(slice(booked, 1, cycle_length_days), array({closing_total_sql}))"
            ),
        }
    )


def build_usage_from_assignments(
    cycles: DataFrame, assignments: DataFrame, cycle_days: int
) -> DataFrame:
    """Build cycle usage from bookings that are already assigned to their payments.

    A cycle's dates are consecutive, so each maps to a distinct slot in a circular array of that
    many days. Bookings can therefore be aggregated to one row per payment before the join to the
    cycle's start date, which then gives the offset for rotating the array.
    """
    n_slots = cycle_days + 1
    slot_totals = (
        assignments.filter("payment_id IS NOT NULL")
        .select(
            "payment_id",
            F.expr(f"pmod(unix_date(booked_date), {n_slots}) AS slot"),
            to_hundredths("hours_booked").alias("hundredths"),
        )
        .groupBy("payment_id")
        .agg(_conditional_sums([f"slot <= {slot}" for slot in range(n_slots)]))
    )
    # Spark interprets SQL lambdas, so per-cycle constants are precomputed outside them.
    unwrapped_sql = f"transform(slice(booked, first_slot + 1, {n_slots}), total -> total - before_start)"
    wrapped_sql = (
        f"transform(slice(booked, 1, first_slot),"
        f" total -> total + booked[{cycle_days}] - before_start)"
    )
    return (
        join_booked_hours(cycles, slot_totals, cycle_days)
        .withColumn(
            "first_slot",
            F.expr(f"pmod(zeroifnull(unix_date(cycle_start_date)), {n_slots})"),
        )
        .withColumn("before_start", F.expr("coalesce(get(booked, first_slot - 1), 0)"))
        .selectExpr(
            *cycles.columns, f"concat({unwrapped_sql}, {wrapped_sql}) AS booked"
        )
    )
