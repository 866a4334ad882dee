"""Queries that build each model from a directory of raw tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.operators.curves import (
    explode_curves_by_day,
    history_start_date,
    build_segment_curves,
)
from lapsebook.operators.mart import attach_students
from lapsebook.operators.staging import stage_source
from lapsebook.plans.models import Models
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.schemas import LESSONS, PAYMENTS, STUDENTS
from lapsebook.sources.tables import Locations, read_source


def stg_payments(spark: SparkSession, data: Locations) -> DataFrame:
    """Cast and rename payment columns, setting unparseable values to null."""
    return stage_source(read_source(spark, data, PAYMENTS), PAYMENTS)


def stg_lessons(spark: SparkSession, data: Locations) -> DataFrame:
    """Cast and rename booking columns, setting unparseable values to null. Duplicates are kept."""
    return stage_source(read_source(spark, data, LESSONS), LESSONS)


def stg_students(spark: SparkSession, data: Locations) -> DataFrame:
    """Return students with the signup time parsed and their other attributes unchanged."""
    return stage_source(read_source(spark, data, STUDENTS), STUDENTS)


def int_payment_cycles(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each payment's billing cycle: bounds, cycle number, renewal flag and closed flag."""
    return Models.load(spark, data, settings).payment_cycles


def int_lesson_cycles(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left-join each booking to every cycle containing it; the payment is null if none match."""
    return Models.load(spark, data, settings).lesson_cycles


def int_cycle_daily_progress(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each payment's cumulative booked hours for every calendar day of its cycle to date."""
    return Models.load(spark, data, settings).daily_progress


def int_segment_burn_curves(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean share of the plan booked by each day, per segment, over closed cycles."""
    return Models.load(spark, data, settings).burn_curves


def burn_curves_lookback(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS, months: int = 3
) -> DataFrame:
    """Return burn curves over a lookback window, for when booking patterns have changed."""
    settings = replace(settings, lookback_months=months)
    last_closed_start_date = F.date_sub(F.lit(settings.as_of), settings.cycle_days)
    models = Models.load(spark, data, settings)
    recent_usage = models.usage_started_in(
        history_start_date(settings), last_closed_start_date
    )
    return explode_curves_by_day(build_segment_curves(recent_usage, settings))


def breakage_estimates(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the linear and segment estimates per payment and day, with their curve inputs."""
    return Models.load(spark, data, settings).daily.select(
        "payment_id",
        "day_in_cycle",
        "n_closed_cycles",
        "pct_booked_today",
        "pct_booked_final",
        "method_used",
        "estimated_breakage_linear_usd",
        "estimated_breakage_segment_usd",
    )


def mart_breakage_daily(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily commission and breakage per payment: estimated if open, actual once closed."""
    return Models.load(spark, data, settings).mart


def current_breakage(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one current snapshot per payment whose cycle has started or has no start date."""
    models = Models.load(spark, data, settings)
    return models.current_of(
        attach_students(models.payment_cycles, models.students)
    ).select(
        "payment_id",
        "student_id",
        "plan_hours",
        "price_per_hour_usd",
        "cycle_number",
        "cycle_start_date",
        "close_date",
        "is_renewal",
        "is_closed",
        "hours_booked_to_date",
        "paid_usd",
        "commission_revenue_usd",
        "method_used",
        "actual_breakage_usd",
        "breakage_usd",
        "country_code",
        "acquisition_channel",
    )
