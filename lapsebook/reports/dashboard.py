"""Dashboard reports on current breakage and the breakage expected from open cycles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsebook.frames import union_all
from lapsebook.functions.amounts import HOURS_TYPE, safe_divide, sum_or_zero
from lapsebook.functions.revenue import LINEAR
from lapsebook.operators.mart import attach_students
from lapsebook.plans.models import Models
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.tables import Locations

DIMENSIONS = ("country_code", "acquisition_channel", "is_renewal")


def aggregate_snapshots(snapshots: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate current snapshots by ``group_keys`` and ``is_closed``."""
    return snapshots.groupBy(*group_keys, "is_closed").agg(
        F.count("*").alias("n_payments"),
        F.sum("paid_usd").alias("paid_usd"),
        F.sum("commission_revenue_usd").alias("commission_revenue_usd"),
        F.sum("breakage_usd").alias("breakage_usd"),
        safe_divide(F.sum("breakage_usd"), F.sum("paid_usd")).alias("breakage_rate"),
    )


def current_totals(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current payment, commission and breakage totals for closed and open cycles."""
    return aggregate_snapshots(Models.load(spark, data, settings).current)


def breakage_by_dimension(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Break down the current totals by each dimension separately, in a single pass."""
    models = Models.load(spark, data, settings)
    map_entries = ", ".join(f"'{name}', CAST({name} AS string)" for name in dimensions)
    snapshots = models.current_of(models.labelled_cycles)
    unpivoted = snapshots.selectExpr(
        "*", f"explode(map({map_entries})) AS (dimension, dimension_value)"
    )
    return aggregate_snapshots(unpivoted, "dimension", "dimension_value")


def closing_forecast(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast breakage from open cycles by close date, including dates when no cycle closes."""
    models = Models.load(spark, data, settings)
    open_snapshots = models.current_of(models.cycles.filter("NOT is_closed"))
    date_spine = spark.range(1, settings.cycle_days + 1, numPartitions=1).select(
        F.date_add(F.lit(settings.as_of), F.col("id").cast("int")).alias("close_date")
    )
    # An unpartitioned window is safe here: there is only one row per day of a cycle.
    cumulative_window = Window.orderBy("close_date")
    return (
        union_all(
            [
                open_snapshots.select("close_date", "method_used", "breakage_usd"),
                date_spine,
            ]
        )
        .groupBy("close_date")
        .agg(
            F.count("method_used").alias("n_payments"),
            F.count_if(F.col("method_used") == LINEAR).alias("n_linear"),
            sum_or_zero("breakage_usd", "double").alias("expected_breakage_usd"),
        )
        .withColumn(
            "cumulative_breakage_usd",
            F.sum("expected_breakage_usd").over(cumulative_window),
        )
    )


def expiring_watchlist(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    within_days: int = 7,
    per_country: int = 20,
) -> DataFrame:
    """Return each country's top expiring payments by expected breakage, for student reminders."""
    models = Models.load(spark, data, settings)
    # Round so that floating-point noise does not break ties between equal amounts.
    rounded_breakage = F.round("breakage_usd", 6)
    closes_soon = F.col("close_date") <= F.lit(
        settings.as_of + timedelta(days=within_days)
    )
    open_snapshots = models.current_of(models.cycles.filter("NOT is_closed"))
    # Spark applies the row number limit within each task before shuffling by country.
    rank_window = Window.partitionBy("country_code").orderBy(
        rounded_breakage.desc(), "payment_id"
    )
    return (
        attach_students(
            open_snapshots.filter(closes_soon & (rounded_breakage > 0)), models.students
        )
        .select(
            "country_code",
            F.row_number().over(rank_window).alias("list_position"),
            "payment_id",
            "student_id",
            "close_date",
            F.expr("plan_hours - hours_booked_to_date")
            .cast(HOURS_TYPE)
            .alias("unbooked_hours"),
            "breakage_usd",
        )
        .filter(F.col("list_position") <= per_country)
    )
