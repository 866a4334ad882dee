"""Burn curves updated incrementally from stored totals, without rescanning booking history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.operators.curves import (
    aggregate_curve_totals,
    explode_curves_by_day,
    build_curves_from_totals,
    history_start_date,
    merge_totals,
)
from lapsebook.plans.models import Models
from lapsebook.sources.stored import StoredTable

TOTALS_SCHEMA = (
    "plan_hours smallint, is_renewal boolean, n_closed_cycles bigint,"
    " booked array<bigint>, as_of_date date"
)


class RunningCurves:
    """Running cycle counts and usage totals per segment, stored for each processed as-of date.

    A cycle is added once, when it closes. Late-arriving records for that cycle are only picked
    up by a full refresh.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, TOTALS_SCHEMA)

    @property
    def covered_until(self) -> date | None:
        watermark = self._table.notes.get("as_of")
        return date.fromisoformat(watermark) if watermark else None

    def advance(self, models: Models) -> None:
        """Add cycles that closed after ``covered_until`` and on or before the models' ``as_of``."""
        as_of = models.settings.as_of
        cycle_days = models.settings.cycle_days
        if self._table.notes.get("cycle_days", cycle_days) != cycle_days:
            raise ValueError("the stored totals were built with another cycle length")
        if models.settings.lookback_months is not None:
            raise ValueError(
                "running totals cover all history and cannot apply a lookback"
            )
        watermark = self.covered_until
        if watermark is not None and as_of <= watermark:
            return

        start_date = (
            F.lit(watermark) - cycle_days + 1
            if watermark
            else history_start_date(models.settings)
        )
        usage = models.usage_started_in(start_date, F.lit(as_of) - cycle_days)
        previous_totals = (
            self._table.read()
            .filter(F.col("as_of_date") == F.lit(watermark))
            .drop("as_of_date")
        )
        totals = merge_totals(
            previous_totals.unionByName(aggregate_curve_totals(usage, cycle_days)),
            cycle_days,
        )
        self._table.append(
            totals.withColumn("as_of_date", F.lit(as_of)),
            as_of=str(as_of),
            cycle_days=cycle_days,
        )

    def history(self) -> DataFrame:
        """Return the curves with one row per as-of date, segment and day."""
        curves = build_curves_from_totals(self._table.read())
        return explode_curves_by_day(curves, by=["as_of_date"]).drop("segment_day_key")
