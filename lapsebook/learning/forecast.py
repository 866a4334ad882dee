"""Forecast commission and breakage revenue from open cycles and expected future payments.

Per-market rates are estimated from recent history: new business per day, renewal rate and
seasonally adjusted utilization. These rates are projected forward as expected values, so after
the first aggregation the cost scales with the number of markets and days rather than the number
of payments.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.frames import null_safe_join, union_all
from lapsebook.functions.dates import truncate_to_month
from lapsebook.learning.features import FINAL_SHARE
from lapsebook.operators.cycles import add_next_cycle, add_cycle_numbers
from lapsebook.operators.mart import attach_students
from lapsebook.operators.ordered import OrderedGroups
from lapsebook.plans.models import Models
from lapsebook.reports.subscriptions import RENEWAL_GRACE_DAYS
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.scratch import materialize
from lapsebook.sources.tables import Locations, has_table, read_table

# Optional payments and bookings from an earlier year, used only to fit seasonality.
ARCHIVE_TABLES = ("archive_payments", "archive_lessons")

# Minimum plan size for pooled accounts. Their renewal and booking behavior differs from that of
# individual students, so their rates are estimated separately.
POOLED_PLAN_HOURS = 100
MARKET_KEYS = ("country_code", "is_pooled")

# Lookback window, in cycle lengths, for estimating new business, renewals and utilization.
RECENT_CYCLES = 3

# Prior weight, in payments, used to shrink market rates toward the global rates and seasonal
# coefficients toward zero.
GLOBAL_PRIOR_WEIGHT = 50

_RADIANS_PER_DAY = 2 * math.pi / 365.25


def _aggregate_usage_by_start(usage_df: DataFrame, settings: Settings) -> DataFrame:
    closed_df = usage_df.filter(
        f"is_closed AND plan_hours BETWEEN 1 AND {POOLED_PLAN_HOURS - 1}"
    )
    start_offset = F.datediff("cycle_start_date", F.lit(settings.as_of)).alias("start")
    return closed_df.groupBy(start_offset).agg(
        F.count("*").alias("n"), F.expr(f"avg({FINAL_SHARE}) AS share")
    )


def _fit_seasonality(usage_dfs: list[DataFrame]) -> Column:
    """Fit an annual sinusoid to daily usage; return its ratio to the annual mean at ``start``."""
    daily = np.array(union_all(usage_dfs).collect(), float).reshape(-1, 3)
    angle = daily[:, 0] * _RADIANS_PER_DAY
    weight = daily[:, 1]
    share = daily[:, 2]
    basis = np.array([np.ones_like(angle), np.sin(angle), np.cos(angle)])
    ridge_gram = basis * weight @ basis.T + np.diag(
        [0, GLOBAL_PRIOR_WEIGHT, GLOBAL_PRIOR_WEIGHT]
    )
    mean, sin_coef, cos_coef = np.linalg.lstsq(ridge_gram, basis * weight @ share)[
        0
    ].tolist()
    if mean <= 0:
        return F.lit(1.0)
    angle = F.col("start") * _RADIANS_PER_DAY
    return F.greatest(
        1 + (sin_coef * F.sin(angle) + cos_coef * F.cos(angle)) / mean, F.lit(0.0)
    )


def _get_current_positions(models: Models) -> DataFrame:
    """Return each started cycle's position at ``as_of``, with its previous and next cycles."""
    by_student = OrderedGroups(models.payments, "student_id")
    started_df = models.intervals.filter(
        F.col("cycle_start_date") <= F.lit(models.settings.as_of)
    )
    cycles_df = add_next_cycle(add_cycle_numbers(started_df, by_student), by_student)
    return models.current_of(attach_students(cycles_df, models.students))


def _build_cohorts(positions_df: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate cycles with a non-null amount by market and ``start`` (days from ``as_of``)."""
    grace_days = RENEWAL_GRACE_DAYS
    filters = {
        "": "true",
        "new_": f"student_id IS NULL OR NOT is_renewal OR start_gap > {grace_days}",
        "unrenewed_": "student_id IS NOT NULL AND next_start_date IS NULL",
    }
    progress = f"coalesce(try_divide(pct_booked_today, pct_booked_final), day / {settings.cycle_days})"
    return (
        positions_df.filter("paid_usd IS NOT NULL")
        .selectExpr(
            "*",
            f"plan_hours >= {POOLED_PLAN_HOURS} AS is_pooled",
            f"datediff(cycle_start_date, DATE '{settings.as_of}') AS start",
            "datediff(cycle_start_date, date(previous_cycle_end)) AS start_gap",
            "IF(student_id IS NULL, NULL, datediff(next_start_date, close_date)) AS renewal_gap",
        )
        .groupBy(*MARKET_KEYS, "start")
        .agg(
            *(
                F.expr(f"sum(IF({c}, 1D, 0D)) AS {prefix}payments")
                for prefix, c in filters.items()
            ),
            *(
                F.expr(f"sum(IF({c}, paid_usd, 0D)) AS {prefix}paid")
                for prefix, c in filters.items()
            ),
            F.expr(f"count_if(renewal_gap <= {grace_days}) AS renewed"),
            F.expr(f"count_if(renewal_gap BETWEEN 1 AND {grace_days}) AS renewed_late"),
            F.expr("double(sum(paid_usd - actual_breakage_usd)) AS used"),
            F.expr("sum(paid_usd - hours_booked_to_date * price) AS unbooked"),
            F.expr(f"sum(paid_usd * least(greatest(1 - {progress}, 0), 1)) AS ahead"),
        )
    )


def _compute_market_rates(
    cohorts_df: DataFrame, seasonality: Column, cycle_days: int
) -> DataFrame:
    """Compute daily new business, renewal rates and utilization for each market."""
    lookback = RECENT_CYCLES * cycle_days

    def trailing_sum(amount: str, last_start: int) -> Column:
        return F.expr(
            f"sum(IF({last_start} - start BETWEEN 0 AND {lookback - 1}, {amount}, 0))"
        )

    last_mature_start = -cycle_days - RENEWAL_GRACE_DAYS
    by_market = cohorts_df.withColumn("season", seasonality).groupBy(*MARKET_KEYS)
    totals_df = by_market.agg(
        (trailing_sum("new_payments", 0) / lookback).alias("daily_new_payments"),
        (trailing_sum("new_paid", 0) / lookback).alias("daily_new_paid"),
        trailing_sum("payments", last_mature_start).alias("decided"),
        trailing_sum("renewed", last_mature_start).alias("renewed"),
        trailing_sum("payments - renewed + renewed_late", last_mature_start).alias(
            "lapsed"
        ),
        trailing_sum("renewed_late", last_mature_start).alias("renewed_late"),
        trailing_sum("payments", -cycle_days).alias("closed"),
        trailing_sum("paid * season", -cycle_days).alias("usable"),
        trailing_sum("used", -cycle_days).alias("used"),
    )
    rate_specs = {
        "renewal_rate": ("renewed", "decided", "decided"),
        "late_renewal_rate": ("renewed_late", "lapsed", "lapsed"),
        "used_rate": ("used", "usable", "closed"),
    }
    global_rates_df = totals_df.groupBy("is_pooled").agg(
        *(
            F.expr(f"zeroifnull(try_divide(sum({numer}), sum({denom}))) AS {rate}")
            for rate, (numer, denom, _) in rate_specs.items()
        )
    )
    smoothed_rates = (
        f"({n} * coalesce(try_divide({numer}, {denom}), {rate}) + {GLOBAL_PRIOR_WEIGHT} * {rate})"
        f" / ({n} + {GLOBAL_PRIOR_WEIGHT}) AS {rate}"
        for rate, (numer, denom, n) in rate_specs.items()
    )
    joined_df = totals_df.join(F.broadcast(global_rates_df), "is_pooled")
    return joined_df.selectExpr(
        *MARKET_KEYS, "daily_new_payments", "daily_new_paid", *smoothed_rates
    )


def _project_future_cycles(
    cohorts_df: DataFrame, rates_df: DataFrame, cycle_days: int, days: int
) -> DataFrame:
    """Project future cycles from pending renewals, new signups and their subsequent renewals.

    Only cycles without a subsequent payment can renew. Closed cycles remain eligible for the rest
    of their grace period.
    """
    grace_remaining = (
        f"(start + {cycle_days + RENEWAL_GRACE_DAYS}) / {RENEWAL_GRACE_DAYS}"
    )
    renewal_prob = f"IF(start > -{cycle_days}, renewal_rate, late_renewal_rate * {grace_remaining})"
    renewals_df = cohorts_df.filter(f"{grace_remaining} > 0").selectExpr(
        *rates_df.columns,
        "'renewal' AS origin",
        f"unrenewed_payments * {renewal_prob} AS payments",
        f"unrenewed_paid * {renewal_prob} AS paid",
        f"greatest(start + {cycle_days}, 1) AS start",
    )
    signups_df = rates_df.selectExpr(
        "*",
        "'signup' AS origin",
        "daily_new_payments AS payments",
        "daily_new_paid AS paid",
        f"explode(sequence(1, {days})) AS start",
    )
    return (
        union_all([renewals_df, signups_df])
        .withColumn("turn", F.expr(f"explode(sequence(0, {days // cycle_days}))"))
        .withColumn("staying", F.pow("renewal_rate", "turn"))
        .selectExpr(
            *MARKET_KEYS,
            "origin",
            "used_rate",
            f"start + turn * {cycle_days} AS start",
            "staying * payments AS payments",
            *(f"staying * paid AS {name}" for name in ("paid", "unbooked", "ahead")),
        )
    )


def future_revenue_forecast(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS, days: int = 91
) -> DataFrame:
    """Forecast payments and revenue over the next ``days`` by country, month and origin.

    The origin is ``running`` for currently open cycles, ``renewal`` for expected renewals of
    existing cycles, and ``signup`` for new and returning students and their renewals. Bookings are
    assumed uniform over a cycle's remaining days, and breakage is recognized on its close date.
    As in the mart, overbooking produces negative breakage. Payments are excluded only if they lack
    a date, plan or price, since they have no start day or amount to project.
    """
    cycle_days = settings.cycle_days
    models = Models.load(spark, data, settings)
    positions_df = materialize(
        _get_current_positions(models).drop("curve"), "positions"
    )
    usage_dfs = [positions_df]
    if all(has_table(spark, data, name) for name in ARCHIVE_TABLES):
        payments_df, lessons_df = (
            read_table(spark, data, name) for name in ARCHIVE_TABLES
        )
        archive = Models(
            models.sources._replace(payments=payments_df, lessons=lessons_df), settings
        )
        usage_dfs.append(archive.with_booked(archive.intervals))
    seasonality = _fit_seasonality(
        [_aggregate_usage_by_start(df, settings) for df in usage_dfs]
    )

    cohorts_df = materialize(_build_cohorts(positions_df, settings), "cohorts")
    rates_df = _compute_market_rates(cohorts_df, seasonality, cycle_days)
    cohorts_df = null_safe_join(cohorts_df, rates_df, MARKET_KEYS)
    open_df = cohorts_df.filter(F.col("start") > -cycle_days).withColumn(
        "origin", F.lit("running")
    )

    month = truncate_to_month(f"DATE '{settings.as_of}' + day")
    close_day = f"start + {cycle_days}"
    booked_per_day = f"to_book / ({close_day} - greatest(start, 1) + 1)"
    return (
        union_all(
            [open_df, _project_future_cycles(cohorts_df, rates_df, cycle_days, days)]
        )
        .filter("payments > 0")
        .withColumn("to_book", F.expr("ahead * used_rate") * seasonality)
        .withColumn(
            "day", F.expr(f"explode(sequence(greatest(start, 1), {close_day}))")
        )
        .filter(F.col("day") <= days)
        .groupBy("country_code", month.alias("revenue_month"), "origin")
        .agg(
            F.expr("sum(IF(day = start, payments, 0)) AS expected_payments"),
            F.expr("sum(IF(day = start, paid, 0)) AS paid_usd"),
            F.expr(
                f"sum({booked_per_day}) * {settings.commission_rate} AS commission_revenue_usd"
            ),
            F.expr(
                f"sum(IF(day = {close_day}, unbooked - to_book, 0)) AS breakage_usd"
            ),
        )
    )
