"""Explode cycle usage by calendar day or calendar month. Neither requires a shuffle."""

from __future__ import annotations

import math
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsebook.frames import create_literal_df
from lapsebook.functions.amounts import to_hours
from lapsebook.functions.dates import format_recent_date_sql
from lapsebook.functions.keys import surrogate_key
from lapsebook.settings import Settings

PROGRESS_COLUMNS = (
    "payment_id",
    "cycle_start",
    "snapshot_date",
    "day_in_cycle",
    "plan_hours",
    "is_renewal",
    "is_closed",
    "hours_booked_to_date",
    "payment_snapshot_key",
)

# Target payments per partition. At one row per day, this produces a mart file of about 150 MB.
PAYMENTS_PER_PORTION = 500_000


def repartition_by_start_date(usage: DataFrame, sized_by: DataFrame) -> DataFrame:
    """Repartition into evenly sized start date ranges before writing a daily table.

    Spark sizes tasks by input bytes, which is far too coarse for rows about to be exploded.
    Clustering by date also keeps each file's date range narrow, so date filters skip most files.

    This eagerly collects payment counts by start date from ``sized_by``; the result is bounded by
    the number of dates. ``repartitionByRange`` would recompute all of ``usage`` to find its bounds.
    """
    spark = usage.sparkSession
    start_day = F.expr("coalesce(unix_date(cycle_start_date), 0)")
    counts = sorted(sized_by.groupBy(start_day).count().collect())
    *offsets, n_payments = accumulate((count for _, count in counts), initial=0)
    rows = (
        {"_start": day, "_count": n, "_earlier": m}
        for (day, n), m in zip(counts, offsets)
    )
    date_offsets = create_literal_df(
        spark, rows, "_start int, _count bigint, _earlier bigint"
    )

    cores = spark.sparkContext.defaultParallelism
    # Use a multiple of the core count so that no core is idle during the last wave of write tasks.
    n_partitions = cores * max(
        1, math.ceil(n_payments / (cores * PAYMENTS_PER_PORTION))
    )
    position = "coalesce(_earlier + pmod(xxhash64(payment_id), _count), 0)"
    return (
        usage.join(F.broadcast(date_offsets), start_day == F.col("_start"), "left")
        .withColumn(
            "_portion",
            F.expr(f"int({position} * {n_partitions} div {max(n_payments, 1)})"),
        )
        .repartitionById(n_partitions, "_portion")
        .select(*usage.columns)
    )


def filter_started_cycles(
    cycles: DataFrame, as_of: date, cycle_days: int | str = "size(booked) - 1"
) -> DataFrame:
    """Drop cycles that start after ``as_of`` and add ``last_day``, the latest day to report.

    An N-day cycle spans N + 1 dates, so a closed cycle runs from day 0 to day N. So does a cycle
    with a null start date: it is kept with null dates and fails the key checks.
    """
    last_day = F.least(
        F.expr(str(cycle_days)), F.datediff(F.lit(as_of), "cycle_start_date")
    )
    return cycles.withColumn("last_day", last_day).filter("last_day >= 0")


def _add_day_columns(cycles: DataFrame, days: str) -> DataFrame:
    return cycles.selectExpr("*", f"{days} AS day").withColumns(
        {
            "day_in_cycle": F.expr("CAST(day AS bigint)"),
            "snapshot_date": F.expr("date_add(cycle_start_date, day)"),
            "is_current_snapshot": F.expr("day = last_day"),
        }
    )


def _add_hours_to_date(days: DataFrame) -> DataFrame:
    return days.withColumn("hours_booked_to_date", to_hours(F.expr("booked[day]")))


def explode_calendar_days(cycles: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per cycle and day up to the reporting date. Booking data is not required."""
    # Cast the ID before exploding so that the cast runs once per payment rather than once per day.
    started_cycles = filter_started_cycles(
        cycles, settings.as_of, settings.cycle_days
    ).selectExpr("*", "CAST(payment_id AS string) AS id_text")
    days = _add_day_columns(started_cycles, "explode(sequence(0, last_day))")
    key = surrogate_key(
        "id_text", format_recent_date_sql("snapshot_date", settings.as_of)
    )
    return days.withColumn("payment_snapshot_key", key)


def explode_daily_usage(usage: DataFrame, settings: Settings) -> DataFrame:
    """Return cumulative booked hours per cycle and day, including days with no bookings."""
    return _add_hours_to_date(explode_calendar_days(usage, settings))


def get_latest_daily_usage(usage: DataFrame, as_of: date) -> DataFrame:
    """Return each cycle's latest ``explode_daily_usage`` row without generating the others."""
    return _add_hours_to_date(
        _add_day_columns(filter_started_cycles(usage, as_of), "last_day")
    )


def explode_monthly_usage(usage: DataFrame, as_of: date) -> DataFrame:
    """Return one row per cycle and overlapping ``month`` up to ``as_of``.

    ``hours_in_month`` holds the hours booked during that month, and ``from_day`` and ``to_day``
    are the first and last cycle days within it. Cycles with a null start date are excluded.
    """
    first_month = "trunc(cycle_start_date, 'month')"
    month_diff = (
        "12 * (year(last_date) - year(cycle_start_date))"
        " + month(last_date) - month(cycle_start_date)"
    )
    return (
        filter_started_cycles(usage, as_of)
        .withColumn("last_date", F.expr("cycle_start_date + last_day"))
        .withColumn("months_in", F.expr(f"explode(sequence(0, {month_diff}))"))
        .withColumn("month", F.expr(f"add_months({first_month}, months_in)"))
        .withColumns(
            {
                "from_day": F.expr("greatest(datediff(month, cycle_start_date), 0)"),
                "to_day": F.expr(
                    "least(datediff(last_day(month), cycle_start_date), last_day)"
                ),
            }
        )
        .withColumn(
            "hours_in_month",
            to_hours(F.expr("booked[to_day] - coalesce(get(booked, from_day - 1), 0)")),
        )
    )


def daily_progress(usage: DataFrame, settings: Settings) -> DataFrame:
    """Return each payment's cumulative booked hours for every day of its cycle."""
    return explode_daily_usage(usage, settings).select(*PROGRESS_COLUMNS)
