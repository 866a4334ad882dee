"""Data issues that pass every quality check but still overstate breakage."""

from __future__ import annotations

from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.frames import union_all
from lapsebook.functions.amounts import PAID_TYPE
from lapsebook.functions.dates import to_calendar_date, micros_between
from lapsebook.operators.ordered import OrderedGroups, max_aggregate
from lapsebook.operators.staging import stage_source
from lapsebook.plans.models import Models
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.schemas import Source
from lapsebook.sources.tables import Locations, read_sources

# A daily row count below this fraction of the average suggests a partial load.
LOW_VOLUME_RATIO = 0.5


def source_freshness(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each source as ``fresh``, ``thin`` or ``stale`` on the reporting date.

    If that date is later than the loaded data, cycles close without their last bookings. The
    baseline row count is the daily mean over one cycle length before the reporting date.
    """
    as_of = f"DATE '{settings.as_of}'"
    in_lookback = f"datediff({as_of}, day) BETWEEN 1 AND {settings.cycle_days}"

    def compute_freshness(source: Source, raw_df: DataFrame) -> DataFrame:
        daily_counts = (
            stage_source(raw_df, source)
            .groupBy(to_calendar_date(source.time_field.staged).alias("day"))
            .count()
        )
        return daily_counts.selectExpr(
            f"'{source.name}' AS source_name",
            f"max(IF(day <= {as_of}, day, NULL)) AS latest_date",
            f"zeroifnull(sum(IF(day = {as_of}, count, 0))) AS n_rows_on_date",
            f"zeroifnull(sum(IF({in_lookback}, count, 0))) / {settings.cycle_days} AS usual_rows",
            f"zeroifnull(sum(IF(day > {as_of}, count, 0))) AS n_future_rows",
        )

    status = (
        "CASE WHEN n_rows_on_date = 0 THEN 'stale'"
        f" WHEN n_rows_on_date < {LOW_VOLUME_RATIO} * usual_rows THEN 'thin' ELSE 'fresh' END"
    )
    sources = read_sources(spark, data).items()
    return union_all(starmap(compute_freshness, sources)).withColumn(
        "status", F.expr(status)
    )


def duplicate_payments(
    spark: SparkSession, data: Locations, within_hours: int = 24
) -> DataFrame:
    """Find likely duplicate charges: same student, plan and price, at most ``within_hours`` apart.

    Both cycles count the same bookings, and the second's unused balance is a refund, not revenue.
    """
    models = Models.load(spark, data)
    charge_keys = ("student_id", "plan_hours", "price_per_hour_usd")
    charges = OrderedGroups(
        models.payments.dropna(subset=charge_keys), *charge_keys
    ).over_earlier(
        models.intervals.dropna(),
        ["cycle_start", "payment_id"],
        earlier=max_aggregate(F.struct("cycle_start", "payment_id")),
    )
    return charges.select(
        "payment_id",
        "student_id",
        F.col("cycle_start").alias("payment_at"),
        F.col("earlier.payment_id").alias("earlier_payment_id"),
        micros_between(F.col("earlier.cycle_start"), F.col("cycle_start")).alias(
            "apart_us"
        ),
        F.expr("plan_hours * price_per_hour_usd").cast(PAID_TYPE).alias("paid_usd"),
    ).filter(F.col("apart_us") <= within_hours * 3_600_000_000)
