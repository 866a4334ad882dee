"""Finance reports on monthly recognized revenue and the deferred revenue from prepaid lessons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lapsebook.functions.amounts import (
    BREAKAGE_TYPE,
    COMMISSION_TYPE,
    PAID_TYPE,
    safe_divide,
    sum_or_zero,
    to_hours,
)
from lapsebook.functions.dates import truncate_to_month
from lapsebook.operators.curves import SEGMENT_KEYS
from lapsebook.operators.mart import compute_commission, add_settlement_columns
from lapsebook.operators.progress import explode_daily_usage, explode_monthly_usage
from lapsebook.plans.models import Models
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.tables import Locations


def _build_cycle_months(
    spark: SparkSession, data: Locations, settings: Settings
) -> DataFrame:
    models = Models.load(spark, data, settings)
    cycle_months = explode_monthly_usage(
        add_settlement_columns(models.with_booked(models.intervals), settings),
        settings.as_of,
    )
    return cycle_months.withColumnRenamed("month", "revenue_month")


def _cumulative_month_window() -> WindowSpec:
    """Return an unpartitioned window for running totals over a report with one row per month."""
    return Window.orderBy("revenue_month")


def monthly_revenue(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly revenue, recognizing commission at booking and breakage at cycle close."""
    cycle_months = _build_cycle_months(spark, data, settings)
    paid = F.expr("IF(from_day = 0, paid_usd, NULL)")
    settled_breakage = F.expr(
        f"IF(to_day = {settings.cycle_days}, actual_breakage_usd, NULL)"
    )
    commission = compute_commission(F.col("hours_in_month"))
    cumulative_revenue = F.sum(
        F.expr("commission_revenue_usd + actual_breakage_usd")
    ).over(_cumulative_month_window())
    return (
        cycle_months.groupBy("revenue_month")
        .agg(
            sum_or_zero(paid, PAID_TYPE).alias("paid_usd"),
            sum_or_zero(commission, COMMISSION_TYPE).alias("commission_revenue_usd"),
            sum_or_zero(settled_breakage, BREAKAGE_TYPE).alias("actual_breakage_usd"),
        )
        .withColumn("revenue_to_date_usd", cumulative_revenue.cast(COMMISSION_TYPE))
    )


def deferred_revenue_rollforward(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll deferred revenue forward from each month's opening balance to its closing balance.

    Payments increase the balance. It is reduced by booked hours, by breakage at cycle close, and by
    ``given_back_usd``: hours that were booked and later cancelled, which count as neither.
    """
    cycle_months = _build_cycle_months(spark, data, settings).filter(
        "paid_usd IS NOT NULL"
    )
    is_close_month = F.col("to_day") == settings.cycle_days
    price = F.col("price_per_hour_usd")
    cancelled_amount = (
        to_hours(F.expr("array_max(booked) - element_at(booked, -1)")) * price
    )
    movements = {
        "paid_usd": F.expr("IF(from_day = 0, paid_usd, NULL)"),
        "booked_usd": F.col("hours_in_month") * price,
        "breakage_usd": F.when(is_close_month, F.col("actual_breakage_usd")),
        "given_back_usd": F.when(is_close_month, cancelled_amount),
    }
    net_change = F.expr("paid_usd - booked_usd - breakage_usd - given_back_usd")
    closing_balance = F.sum(net_change).over(_cumulative_month_window())
    return (
        cycle_months.groupBy("revenue_month")
        .agg(
            *(
                sum_or_zero(amount, BREAKAGE_TYPE).alias(name)
                for name, amount in movements.items()
            )
        )
        .select(
            "revenue_month",
            (closing_balance - net_change).alias("opening_usd"),
            *movements,
            closing_balance.alias("closing_usd"),
        )
    )


def breakage_bridge(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose the month-over-month change in settled breakage into volume, mix and usage effects.

    Volume is the change at the prior month's overall rate, mix is the additional change at its
    per-segment rates, and usage is the residual. The three sum to the total change. If no paid
    cycle closed in the prior month, the rate is undefined and the whole change counts as volume.

    Returns one row per month from the first close to the reporting date, with breakage matching
    ``monthly_revenue``. ``is_partial`` flags an incomplete final month.
    """
    settled = Models.load(spark, data, settings).settled
    monthly_totals = settled.groupBy(
        truncate_to_month("close_date").alias("month"), *SEGMENT_KEYS
    ).agg(
        F.sum("paid_usd").alias("paid"), F.sum("actual_breakage_usd").alias("breakage")
    )
    # Explode each total across its own and all later months so that every month has a row.
    month_spine_sql = (
        f"explode(sequence(month, DATE '{settings.as_of}', INTERVAL 1 MONTH))"
    )
    period_conditions = {
        "": "month = close_month",
        "previous_": "add_months(month, 1) = close_month",
    }
    segment_totals = (
        monthly_totals.withColumn("close_month", F.expr(month_spine_sql))
        .groupBy("close_month", *SEGMENT_KEYS)
        .agg(
            *(
                F.expr(f"sum(IF({in_period}, {amount}, 0)) AS {prefix}{amount}")
                for prefix, in_period in period_conditions.items()
                for amount in ("paid", "breakage")
            )
        )
    )
    paid = F.col("paid")
    previous_amounts = (F.col("previous_breakage"), F.col("previous_paid"))
    overall_rate = safe_divide(
        *(F.sum(c).over(Window.partitionBy("close_month")) for c in previous_amounts)
    )
    at_overall_rate = F.coalesce(paid * overall_rate, F.col("breakage").cast("double"))
    at_segment_rate = F.when(
        overall_rate.isNotNull(), paid * safe_divide(*previous_amounts)
    )
    return (
        segment_totals.withColumn("at_overall_rate", at_overall_rate)
        .withColumn("at_own_rate", F.coalesce(at_segment_rate, "at_overall_rate"))
        .groupBy("close_month")
        .agg(
            F.expr("double(sum(previous_breakage)) AS previous_breakage_usd"),
            F.expr("sum(at_overall_rate - previous_breakage) AS volume_effect_usd"),
            F.expr("sum(at_own_rate - at_overall_rate) AS mix_effect_usd"),
            F.expr("sum(breakage - at_own_rate) AS usage_effect_usd"),
            F.expr("double(sum(breakage)) AS breakage_usd"),
        )
        .withColumn("is_partial", F.last_day("close_month") > F.lit(settings.as_of))
    )


def count_daily_subscribers(cycles: DataFrame, settings: Settings) -> DataFrame:
    """Return the exact number of students with an open cycle at the end of each day.

    A student is counted from each start date until that cycle ends or their next one starts. These
    intervals never overlap, so they can be summed without a daily distinct count.
    """
    next_start = F.lead("cycle_start_date").over(
        Window.partitionBy("student_id").orderBy("cycle_start_date")
    )
    active_days = F.least(
        F.datediff(next_start, "cycle_start_date"), F.lit(settings.cycle_days)
    )
    return (
        cycles.select("student_id", "cycle_start_date")
        .dropna()
        .distinct()
        .withColumn("days", active_days)
        .groupBy("cycle_start_date", "days")
        .count()
        .withColumn("day", F.expr("explode(sequence(0, days - 1))"))
        .groupBy(F.expr("cycle_start_date + day").alias("snapshot_date"))
        .agg(F.sum("count").alias("n_students"))
    )


def daily_open_balance(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the unbooked prepaid hours and their value across the cycles open on each day."""
    models = Models.load(spark, data, settings)
    usage = models.with_booked(models.intervals.filter("cycle_start IS NOT NULL"))
    unbooked_hundredths = F.expr("greatest(plan_hours * 100L - booked[day], 0)")
    unbooked_usd = to_hours(unbooked_hundredths) * F.col("price_per_hour_usd")
    return (
        explode_daily_usage(usage, settings)
        .filter(F.col("day") < settings.cycle_days)
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("n_cycles"),
            to_hours(F.sum(unbooked_hundredths)).alias("unbooked_hours"),
            sum_or_zero(unbooked_usd, BREAKAGE_TYPE).alias("unbooked_usd"),
        )
        .join(
            count_daily_subscribers(models.intervals, settings), "snapshot_date", "left"
        )
        .selectExpr(
            "snapshot_date",
            "n_cycles",
            "coalesce(n_students, 0) AS n_students",
            "unbooked_hours",
            "unbooked_usd",
        )
    )
