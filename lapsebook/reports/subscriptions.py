"""Reports on subscription renewals, gaps, overlapping cycles and churn."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsebook.functions.amounts import to_hours, to_hundredths
from lapsebook.functions.dates import (
    to_calendar_date,
    add_days,
    micros_between,
    truncate_to_month,
)
from lapsebook.operators.assignment import join_cycles
from lapsebook.operators.cycles import add_next_cycle, close_date, add_cycle_numbers
from lapsebook.operators.mart import add_settlement_columns
from lapsebook.operators.ordered import OrderedGroups, max_aggregate, row_count
from lapsebook.plans.models import Models
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.tables import Locations

# A payment up to this many days after a cycle's close still counts as its renewal.
RENEWAL_GRACE_DAYS = 7

# Billing runs up to a second early or late.
JITTER_MICROS = 1_000_000

_USAGE_BAND_SQL = """
CASE WHEN element_at(booked, -1) <= 0 THEN 'none'
     WHEN element_at(booked, -1) < plan_hours * 50L THEN 'low'
     WHEN element_at(booked, -1) < plan_hours * 100L THEN 'high'
     ELSE 'full' END
"""


def _get_student_cycles(models: Models) -> DataFrame:
    return models.intervals.filter("student_id IS NOT NULL AND cycle_start IS NOT NULL")


def _build_account_groups(models: Models) -> OrderedGroups:
    return OrderedGroups(models.payments.filter("student_id IS NOT NULL"), "student_id")


def renewal_outcomes(models: Models) -> DataFrame:
    """Return usage, ``is_renewed`` and the next plan for cycles whose grace period has ended."""
    accounts = _build_account_groups(models)
    cycles = add_next_cycle(
        add_cycle_numbers(_get_student_cycles(models), accounts), accounts
    )
    cutoff_date = models.settings.as_of - timedelta(days=RENEWAL_GRACE_DAYS)
    eligible_cycles = cycles.filter(
        (F.col("plan_hours") > 0) & (close_date() <= F.lit(cutoff_date))
    )
    is_renewed = F.expr(
        f"coalesce(next_start_date <= close_date + {RENEWAL_GRACE_DAYS}, false)"
    )
    return add_settlement_columns(
        models.with_booked(eligible_cycles), models.settings
    ).withColumn("is_renewed", is_renewed)


def renewal_by_usage(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute renewal rates, upgrades and downgrades by usage band and ``is_renewal``."""
    return (
        renewal_outcomes(Models.load(spark, data, settings))
        .groupBy(F.expr(_USAGE_BAND_SQL).alias("usage_band"), "is_renewal")
        .agg(
            F.expr("count(*) AS n_payments"),
            F.expr("count_if(is_renewed) AS n_renewed"),
            F.expr("count_if(is_renewed) / count(*) AS renewal_rate"),
            F.expr(
                "count_if(is_renewed AND next_plan_hours > plan_hours) AS n_upgraded"
            ),
            F.expr(
                "count_if(is_renewed AND next_plan_hours < plan_hours) AS n_downgraded"
            ),
        )
    )


def renewal_timing_profile(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize renewal offsets from the end of the previous cycle, by month."""
    models = Models.load(spark, data, settings)
    timing = F.expr(
        "CASE WHEN offset_us = 0 THEN 'exact'"
        f" WHEN abs(offset_us) <= {JITTER_MICROS} THEN 'jitter'"
        " WHEN NOT is_other_date THEN 'same_date'"
        " WHEN offset_us < 0 THEN 'early' ELSE 'late' END"
    )
    return (
        add_cycle_numbers(_get_student_cycles(models), _build_account_groups(models))
        .filter("is_renewal")
        .withColumns(
            {
                "offset_us": micros_between(
                    F.col("previous_cycle_end"), F.col("cycle_start")
                ),
                "is_other_date": to_calendar_date("previous_cycle_end")
                != F.col("cycle_start_date"),
            }
        )
        .groupBy(
            truncate_to_month("cycle_start").alias("start_month"),
            timing.alias("timing"),
        )
        .agg(
            F.count("*").alias("n_renewals"),
            F.count_if("is_other_date").alias("n_other_date"),
            F.min("offset_us").alias("min_offset_us"),
            F.max("offset_us").alias("max_offset_us"),
        )
    )


def subscription_spells(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group each student's contiguous cycles into spells to identify churn and reactivation.

    Payments are pre-aggregated by start date, so each window partition has at most one row per date.
    """
    cycles = _get_student_cycles(Models.load(spark, data, settings))
    student_window = Window.partitionBy("student_id").orderBy("cycle_start_date")
    return (
        cycles.filter(F.col("cycle_start_date") <= F.lit(settings.as_of))
        .groupBy("student_id", "cycle_start_date", close_date().alias("close_date"))
        .count()
        .withColumn(
            "gap",
            F.datediff("cycle_start_date", F.lag("close_date").over(student_window)),
        )
        .withColumn(
            "spell_number",
            F.count_if(F.expr("gap IS NULL OR gap > 0")).over(student_window),
        )
        .groupBy("student_id", "spell_number")
        .agg(
            F.min("cycle_start_date").alias("start_date"),
            F.max("close_date").alias("end_date"),
            F.sum("count").alias("n_payments"),
            F.expr("bigint(max(IF(gap > 0, gap, NULL))) AS days_since_previous"),
            (F.max("close_date") > F.lit(settings.as_of)).alias("is_active"),
        )
    )


def shift_overlapping_cycles(
    cycles: DataFrame, accounts: OrderedGroups, cycle_days: int
) -> DataFrame:
    """Start each cycle at the later of its payment time and the previous shifted cycle's end.

    This recurrence has a closed form. With ``anchor = payment time - n_earlier * cycle length``,
    the shifted start is the running maximum of ``anchor`` plus ``n_earlier * cycle length``.
    """
    order = ["cycle_start", "payment_id"]
    prior_cycles_duration = F.expr(f"make_dt_interval({cycle_days}) * n_earlier")
    anchored = accounts.over_earlier(cycles, order, n_earlier=row_count()).withColumn(
        "anchor", F.col("cycle_start") - prior_cycles_duration
    )
    return (
        accounts.over_earlier(
            anchored, order, earlier_anchor=max_aggregate(F.col("anchor"))
        )
        .select(
            "payment_id",
            "student_id",
            F.col("cycle_start").alias("payment_at"),
            (F.greatest("anchor", "earlier_anchor") + prior_cycles_duration).alias(
                "cycle_start"
            ),
        )
        .withColumn("cycle_end_exclusive", add_days("cycle_start", cycle_days))
    )


def reanchored_cycles(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum booked hours per cycle after shifting overlapping cycles to avoid double counting."""
    models = Models.load(spark, data, settings)
    shifted_cycles = shift_overlapping_cycles(
        _get_student_cycles(models), _build_account_groups(models), settings.cycle_days
    )
    booked_totals = (
        join_cycles(models.lessons, shifted_cycles, settings.cycle_days, "inner")
        .groupBy("payment_id")
        .agg(F.sum(to_hundredths("hours_booked")).alias("hundredths"))
    )
    return shifted_cycles.join(booked_totals, "payment_id", "left").select(
        "payment_id",
        "student_id",
        F.col("cycle_start").alias("effective_start"),
        F.col("cycle_end_exclusive").alias("effective_end"),
        micros_between(F.col("payment_at"), F.col("cycle_start")).alias("shift_us"),
        to_hours(F.expr("coalesce(hundredths, 0)")).alias("total_hours_booked"),
    )
