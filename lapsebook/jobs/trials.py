"""Trial runs of the jobs. Each writes to scratch space and returns its output.

They preview what a job would publish from the given sources without modifying a real warehouse,
and exercise the recovery procedures that operators depend on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.frames import create_empty_df, union_all
from lapsebook.functions.amounts import HOURS_TYPE, sum_or_zero
from lapsebook.jobs.archive import PositionArchive
from lapsebook.jobs.gated import GatedBuild, build_from_csv, build_with_quarantine
from lapsebook.jobs.incremental import IncrementalBuild
from lapsebook.jobs.refresh import build_models, refresh
from lapsebook.jobs.running_curves import RunningCurves
from lapsebook.jobs.warehouse import BUILD_STATUS, Warehouse
from lapsebook.operators.mart import MART_SCHEMA
from lapsebook.plans.layers import (
    BURN_CURVES,
    DAILY_PROGRESS,
    LESSON_CYCLES,
    MART,
    PAYMENT_CYCLES,
)
from lapsebook.plans.models import Models
from lapsebook.quality.dictionary import describe_columns
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.catalog import Layer
from lapsebook.sources.csv_files import unpack_export
from lapsebook.sources.schemas import SOURCES
from lapsebook.sources.scratch import create_scratch_folder
from lapsebook.sources.tables import Locations, read_feeds, read_sources

# The column of each stored model whose sum serves as its control total.
CONTROL_COLUMNS = {
    PAYMENT_CYCLES: "plan_hours",
    LESSON_CYCLES: "hours_booked",
    DAILY_PROGRESS: "hours_booked_to_date",
    BURN_CURVES: "n_closed_cycles",
    MART: "hours_booked_to_date",
}


def _get_build_date(warehouse: Warehouse, model: str) -> date:
    return date.fromisoformat(warehouse.table(model).notes["parameters"]["as_of"])


def _get_mart_if_passed(passed: bool, warehouse: Warehouse) -> DataFrame:
    return warehouse[MART] if passed else create_empty_df(warehouse.spark, MART_SCHEMA)


def _build_published_mart(
    spark: SparkSession, data: Locations, settings: Settings
) -> DataFrame:
    return build_models(Warehouse.temporary(spark), data, settings)[MART]


def _build_previous_day_warehouse(
    spark: SparkSession, data: Locations, settings: Settings
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    build_models(warehouse, data, settings.on(settings.as_of - timedelta(days=1)))
    return warehouse


def daily_refresh(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the daily job, including data quality checks, and return the published mart."""
    warehouse = Warehouse.temporary(spark)
    refresh(warehouse, data, settings)
    return warehouse[MART]


def production_refresh(spark: SparkSession, data: Locations) -> DataFrame:
    """Run the daily job with the default date and return each payment's current snapshot."""
    warehouse = Warehouse.temporary(spark)
    refresh(warehouse, data)
    current_snapshots = warehouse[MART].filter("is_current_snapshot")
    return current_snapshots.select(
        "payment_id",
        F.lit(_get_build_date(warehouse, MART)).alias("as_of_date"),
        "snapshot_date",
        "day_in_cycle",
        "is_closed",
        "hours_booked_to_date",
        "commission_revenue_usd",
        "breakage_usd",
    )


def breakage_backfill(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    day: date = date(2026, 1, 15),
) -> DataFrame:
    """Publish the mart as of an earlier date.

    Later payments are excluded, and cycles that closed after that date are treated as open.
    """
    return _build_published_mart(spark, data, settings.on(day))


def breakage_cycle_length(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    cycle_days: int = 30,
) -> DataFrame:
    """Publish the mart with a different cycle length, leaving payment timestamps unchanged."""
    return _build_published_mart(spark, data, replace(settings, cycle_days=cycle_days))


def publish_views(spark: SparkSession, data: Locations) -> DataFrame:
    """Publish only the staging views and return their rows as queried through the catalog."""
    warehouse = Warehouse.temporary(spark)
    warehouse.publish_views(data)
    return union_all(
        spark.table(warehouse.catalog.name(Layer.STAGING, source.staging_model)).select(
            F.lit(source.staging_model).alias("model"), "*"
        )
        for source in SOURCES
    )


def publish_layers(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish yesterday's models, overwrite them with today's, and describe the catalog."""
    warehouse = _build_previous_day_warehouse(spark, data, settings)
    build_models(warehouse, data, settings)
    return warehouse.describe()


def data_dictionary(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish twice, then list every column's comment, checks and nulls from the catalog."""
    warehouse = _build_previous_day_warehouse(spark, data, settings)
    build_models(warehouse, data, settings)
    return describe_columns(warehouse)


def resume_stopped_refresh(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stop today's refresh after two models, resume it, and show which attempt wrote each model."""
    warehouse = _build_previous_day_warehouse(spark, data, settings)
    build_models(warehouse, data, settings, stop_after=LESSON_CYCLES)
    build_models(warehouse, data, settings)
    return union_all(
        warehouse[model].select(
            F.lit(model).alias("model"),
            F.lit(warehouse.table(model).notes["attempt"]).alias("attempt"),
            F.lit(_get_build_date(warehouse, model)).alias("as_of_date"),
            F.count("*").alias("row_count"),
            sum_or_zero(column, HOURS_TYPE).alias("control_total"),
        )
        for model, column in CONTROL_COLUMNS.items()
    )


def gated_build(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the gated build; return whether each source and model passed, failed or was skipped."""
    warehouse = Warehouse.temporary(spark)
    GatedBuild(warehouse, data, settings).run()
    return warehouse[BUILD_STATUS]


def csv_to_mart(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the gated build on a CSV export and return the mart (empty if a quality gate fails)."""
    warehouse = Warehouse.temporary(spark)
    return _get_mart_if_passed(
        build_from_csv(warehouse, unpack_export(spark, data), settings), warehouse
    )


def quarantined_build(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine rows that would fail a quality gate and return the mart built from the rest."""
    warehouse = Warehouse.temporary(spark)
    return _get_mart_if_passed(
        build_with_quarantine(warehouse, data, settings), warehouse
    )


def incremental_mart_refresh(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    until: date = date(2026, 4, 30),
) -> DataFrame:
    """Build the models, update them from the change feeds up to ``until``, and return the mart."""
    warehouse = Warehouse.temporary(spark)
    build = IncrementalBuild(warehouse)
    build.start(data, settings)
    build.advance(read_feeds(spark, data), settings.on(until))
    return warehouse[MART]


def incremental_burn_curves(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS, weeks: int = 3
) -> DataFrame:
    """Build the curves as of ``weeks`` weeks ago, update them weekly, and return every snapshot."""
    sources = read_sources(spark, data)
    curves = RunningCurves(spark, create_scratch_folder(spark, "running-curves"))
    for weeks_ago in range(weeks, -1, -1):
        curves.advance(
            Models(sources, settings.on(settings.as_of - timedelta(weeks=weeks_ago)))
        )
    return curves.history()


def backfill_date_range(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill the archive, stopping halfway, resuming and then rerunning one date.

    ``dates`` defaults to the last six month ends.
    """
    dates = dates or settings.month_ends(6)
    first_half = dates[: (len(dates) + 1) // 2]
    archive = PositionArchive(
        Models.load(spark, data, settings), create_scratch_folder(spark, "archive")
    )
    archive.backfill(first_half)
    archive.backfill(dates)
    archive.backfill(first_half[-1:], rerun=True)
    return archive.read()
