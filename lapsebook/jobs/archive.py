"""Point-in-time snapshots of payment positions on selected past dates, such as month ends."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from lapsebook.plans.models import Models, positions_on
from lapsebook.session import run_concurrently
from lapsebook.sources.files import HadoopFileSystem
from lapsebook.sources.scratch import materialize
from lapsebook.sources.stored import StoredTable

POSITION_TYPES = {
    "payment_id": "bigint",
    "is_closed": "boolean",
    "hours_booked_to_date": "decimal(38,2)",
    "commission_revenue_usd": "decimal(38,5)",
    "method_used": "string",
    "breakage_usd": "double",
}

_DATE_PREFIX = "as_of_date="


class PositionArchive:
    """Store one table per date, so a failed rerun leaves that date's existing snapshot intact."""

    def __init__(self, models: Models, folder: str) -> None:
        self._models = models
        self._spark = models.spark
        self._files = HadoopFileSystem(self._spark, folder)
        self._folder = folder

    @cached_property
    def _usage(self) -> DataFrame:
        """Materialized usage. It is date-independent, so bookings are read once for all dates."""
        return materialize(self._models.usage, "usage")

    def _table_of(self, day: date) -> StoredTable:
        return StoredTable(self._spark, f"{self._folder}/{_DATE_PREFIX}{day}")

    def is_finished(self, day: date) -> bool:
        """Return whether the date's snapshot was fully written with the current settings."""
        return self._table_of(day).notes == self._models.settings.on(day).as_text()

    def backfill(self, dates: Iterable[date], rerun: bool = False) -> list[date]:
        """Write the unfinished dates (all dates if ``rerun``) and return the dates written."""
        pending_dates = [
            day for day in sorted(set(dates)) if rerun or not self.is_finished(day)
        ]
        if not pending_dates:
            return pending_dates
        usage = self._usage
        settings = self._models.settings

        def write_snapshot(day: date) -> None:
            positions = positions_on(usage, settings, day).selectExpr(
                f"DATE '{day}' AS as_of_date", *POSITION_TYPES
            )
            self._table_of(day).replace(positions, **settings.on(day).as_text())

        run_concurrently(self._spark, write_snapshot, pending_dates)
        return pending_dates

    def read(self) -> DataFrame:
        """Read the positions for all finished dates."""
        partitions = [
            name
            for name in self._files.names(self._folder)
            if name.startswith(_DATE_PREFIX)
        ]
        dates = [
            date.fromisoformat(name.removeprefix(_DATE_PREFIX)) for name in partitions
        ]
        columns = {"as_of_date": "date", **POSITION_TYPES}
        schema = ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
        finished_paths = [
            self._table_of(day).location for day in dates if self.is_finished(day)
        ]
        return self._spark.read.schema(schema).parquet(*finished_paths)
