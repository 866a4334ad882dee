"""Audit queries that show the inputs and result of each calculation step.

Use these to trace a disputed figure back through the models. They use the same operators
as the mart, so they cannot drift from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsebook.operators import mart
from lapsebook.operators.curves import SEGMENT_KEYS, mean_share_sql
from lapsebook.operators.cycles import build_numbered_cycles
from lapsebook.operators.progress import explode_calendar_days, explode_daily_usage
from lapsebook.plans.models import Models
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.tables import Locations

PAYMENT_DAY_KEY = ("payment_id", "day_in_cycle")
ESTIMATE_INPUTS = ("plan_hours", "price_per_hour_usd", "hours_booked_to_date")


def _build_daily_usage(models: Models, cycles: DataFrame) -> DataFrame:
    usage = mart.add_settlement_columns(models.with_booked(cycles), models.settings)
    return explode_daily_usage(usage, models.settings)


def _select_daily_usage(
    spark: SparkSession, data: Locations, settings: Settings, *columns: str
) -> DataFrame:
    models = Models.load(spark, data, settings)
    return _build_daily_usage(models, models.intervals).select(
        *PAYMENT_DAY_KEY, *columns
    )


def _select_calendar_days(
    spark: SparkSession, data: Locations, settings: Settings, *columns: str
) -> DataFrame:
    cycles = Models.load(spark, data, settings).intervals
    return explode_calendar_days(cycles, settings).select(*PAYMENT_DAY_KEY, *columns)


def _select_estimates(
    spark: SparkSession, data: Locations, settings: Settings, *columns: str
) -> DataFrame:
    return Models.load(spark, data, settings).daily.select(*PAYMENT_DAY_KEY, *columns)


def cycle_bounds(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the start and end of each payment's cycle."""
    return Models.load(spark, data, settings).intervals.select(
        "payment_id", "cycle_start", "cycle_start_date", "cycle_end_exclusive"
    )


def closed_flag(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each cycle has ended by the reporting date."""
    return Models.load(spark, data, settings).intervals.select(
        "payment_id", "cycle_end_exclusive", "is_closed"
    )


def cycle_number(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each payment's sequence number in its student's history."""
    return Models.load(spark, data, settings).payment_cycles.select(
        "payment_id", "student_id", "cycle_start", "cycle_number", "is_renewal"
    )


def previous_cycle_end(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the end of the student's previous cycle for each payment."""
    payments = Models.load(spark, data, settings).payments
    return build_numbered_cycles(payments, settings.cycle_days).select(
        "payment_id", "student_id", "cycle_number", "cycle_start", "previous_cycle_end"
    )


def cycle_day_spine(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the date spine: one row per payment and snapshot date."""
    return _select_calendar_days(
        spark, data, settings, "cycle_start_date", "snapshot_date"
    )


def surrogate_key(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the surrogate key for each payment and day."""
    return _select_calendar_days(
        spark, data, settings, "snapshot_date", "payment_snapshot_key"
    )


def current_snapshot_flag(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the snapshot of each payment that counts towards current totals."""
    return _select_calendar_days(
        spark, data, settings, "snapshot_date", "is_current_snapshot"
    )


def hours_to_date(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cycle's cumulative booked hours at the end of each day."""
    return _select_daily_usage(
        spark, data, settings, "snapshot_date", "hours_booked_to_date"
    )


def attach_price(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the student and hourly price for each payment and day."""
    return _select_calendar_days(
        spark, data, settings, "student_id", "price_per_hour_usd"
    )


def commission_revenue(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return commission earned to date. It is cumulative, so it must not be summed over days."""
    columns = ("hours_booked_to_date", "price_per_hour_usd", "commission_revenue_usd")
    return _select_estimates(spark, data, settings, *columns)


def actual_breakage(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the actual breakage, which is repeated on every day of a closed cycle."""
    return _select_daily_usage(
        spark, data, settings, *ESTIMATE_INPUTS, "is_closed", "actual_breakage_usd"
    )


def attach_students(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the student's country and acquisition channel for each payment and day."""
    models = Models.load(spark, data, settings)
    return explode_calendar_days(
        mart.attach_students(models.intervals, models.students), settings
    ).select(*PAYMENT_DAY_KEY, "student_id", "country_code", "acquisition_channel")


def closed_pct_booked(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the share of the plan booked per closed cycle and day, which burn curves average."""
    models = Models.load(spark, data, settings)
    return _build_daily_usage(models, models.cycles.filter("is_closed")).selectExpr(
        *PAYMENT_DAY_KEY,
        *SEGMENT_KEYS,
        f"{mean_share_sql('booked[day]', '1')} AS pct_booked",
    )


def final_day_curve(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each segment's share of the plan booked at cycle close."""
    return Models.load(spark, data, settings).curves.selectExpr(
        *SEGMENT_KEYS, f"curve[{settings.cycle_days}] AS pct_booked_final"
    )


def attach_curve_today(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the segment's curve value and closed cycle count for each payment and day."""
    return _select_estimates(
        spark, data, settings, *SEGMENT_KEYS, "n_closed_cycles", "pct_booked_today"
    )


def attach_curve_final(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the segment's final curve value for each payment and day."""
    return _select_estimates(spark, data, settings, *SEGMENT_KEYS, "pct_booked_final")


def linear_estimate(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the linear estimate for each payment and day."""
    return _select_estimates(
        spark, data, settings, *ESTIMATE_INPUTS, "estimated_breakage_linear_usd"
    )


def segment_estimate(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the segment estimate for each payment and day."""
    columns = ("pct_booked_today", "pct_booked_final", "estimated_breakage_segment_usd")
    return _select_estimates(spark, data, settings, *ESTIMATE_INPUTS, *columns)


def choose_method(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the estimation method selected for each payment and day."""
    return _select_estimates(spark, data, settings, "n_closed_cycles", "method_used")


def resolve_breakage(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the reported breakage with the actual and the two estimates it is selected from."""
    estimate_columns = (
        "estimated_breakage_linear_usd",
        "estimated_breakage_segment_usd",
    )
    columns = ("method_used", *estimate_columns, "actual_breakage_usd", "breakage_usd")
    return _select_estimates(spark, data, settings, *columns)
