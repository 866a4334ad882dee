"""Compute commission and breakage per payment, as daily snapshots or the latest snapshot only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsebook.functions import revenue
from lapsebook.functions.amounts import (
    BREAKAGE_TYPE,
    COMMISSION_TYPE,
    HOURS_TYPE,
    PAID_TYPE,
    to_hours,
)
from lapsebook.operators.cycles import close_date
from lapsebook.operators.progress import explode_daily_usage, get_latest_daily_usage
from lapsebook.settings import Settings

MART_COLUMNS = {
    "payment_id": "bigint",
    "student_id": "bigint",
    "snapshot_date": "date",
    "day_in_cycle": "bigint",
    "plan_hours": "smallint",
    "is_renewal": "boolean",
    "is_closed": "boolean",
    "hours_booked_to_date": HOURS_TYPE,
    "commission_revenue_usd": COMMISSION_TYPE,
    "method_used": "string",
    "estimated_breakage_linear_usd": "double",
    "estimated_breakage_segment_usd": "double",
    "actual_breakage_usd": BREAKAGE_TYPE,
    "breakage_usd": "double",
    "payment_snapshot_key": "string",
    "country_code": "string",
    "acquisition_channel": "string",
    "is_current_snapshot": "boolean",
}

MART_SCHEMA = ", ".join(f"{name} {sql_type}" for name, sql_type in MART_COLUMNS.items())


def attach_students(df: DataFrame, students: DataFrame) -> DataFrame:
    """Left-join the staged student columns. Rows with no matching student get nulls."""
    return df.join(students, "student_id", "left")


def add_settlement_columns(usage: DataFrame, settings: Settings) -> DataFrame:
    """Add ``close_date``, ``paid_usd``, ``commission_per_hour`` and, if closed, actual breakage.

    Actual breakage uses the peak end-of-day booked hours, so hours that are booked and later
    reversed do not count as breakage. ``price`` and ``actual`` hold the hourly price and actual
    breakage as doubles, which avoids repeating the cast for each day of the cycle.
    """
    plan = F.col("plan_hours")
    price = F.col("price_per_hour_usd")
    breakage = revenue.actual_breakage(plan, to_hours(F.array_max("booked")), price)
    actual_breakage = F.when(F.col("is_closed"), breakage)
    return usage.withColumns(
        {
            "close_date": close_date(),
            "paid_usd": (plan * price).cast(PAID_TYPE),
            "commission_per_hour": price * settings.commission_rate,
            "actual_breakage_usd": actual_breakage,
            "price": price.cast("double"),
            "actual": actual_breakage.cast("double"),
        }
    )


def compute_commission(hours: Column) -> Column:
    """Compute the commission on ``hours``. Requires the output of ``add_settlement_columns``."""
    return revenue.commission_revenue(hours, F.col("commission_per_hour"))


def add_curve_shares(daily_usage: DataFrame) -> DataFrame:
    """Add the ``curve`` values for each row's snapshot day and closing day."""
    return daily_usage.selectExpr(
        "*",
        "curve[day] AS pct_booked_today",
        "curve[size(booked) - 1] AS pct_booked_final",
    )


def add_revenue(daily_usage: DataFrame, settings: Settings) -> DataFrame:
    """Add commission, the linear and segment estimates, the selected one and reported breakage.

    Closed cycles also get estimates so that backtests can compare them with actual breakage.
    """
    plan = F.col("plan_hours")
    price = F.col("price")
    booked = F.expr("booked[day] / 100")
    method = revenue.choose_method(F.col("n_closed_cycles"), settings.min_closed_cycles)
    linear = revenue.linear_estimate(
        plan, booked, price, F.col("day"), F.expr("size(booked) - 1")
    )
    segment = revenue.segment_estimate(
        plan, booked, price, F.col("pct_booked_today"), F.col("pct_booked_final")
    )
    estimate = revenue.select_estimate(method, linear, segment)
    return daily_usage.withColumns(
        {
            "commission_revenue_usd": compute_commission(F.col("hours_booked_to_date")),
            "method_used": method,
            "estimated_breakage_linear_usd": linear,
            "estimated_breakage_segment_usd": segment,
            "estimated_breakage_usd": estimate,
            "breakage_usd": revenue.resolve_breakage(
                F.col("is_closed"), F.col("actual"), estimate
            ),
        }
    )


def daily_positions(usage_with_curves: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per payment and day, with the mart columns and intermediate calculations."""
    daily_usage = explode_daily_usage(
        add_settlement_columns(usage_with_curves, settings), settings
    )
    return add_revenue(add_curve_shares(daily_usage), settings)


def build_current_snapshots(
    usage_with_curves: DataFrame, settings: Settings
) -> DataFrame:
    """Return the latest ``daily_positions`` row for each payment.

    This is the closing day for closed cycles and the reporting date for open ones.
    """
    latest_usage = get_latest_daily_usage(
        add_settlement_columns(usage_with_curves, settings), settings.as_of
    )
    return add_revenue(add_curve_shares(latest_usage), settings)
