"""Every model of the project, composed on demand from the three raw sources."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.frames import prevent_filter_pushdown
from lapsebook.operators.assignment import lesson_cycles, build_student_timelines
from lapsebook.operators.curves import (
    join_segment_values,
    explode_curves_by_day,
    build_segment_curves,
)
from lapsebook.operators.cycles import (
    build_cycle_intervals,
    flag_closed,
    flag_renewals,
    payment_cycles,
)
from lapsebook.operators.mart import (
    MART_COLUMNS,
    attach_students,
    build_current_snapshots,
    daily_positions,
    add_settlement_columns,
)
from lapsebook.operators.ordered import OrderedGroups
from lapsebook.operators.progress import daily_progress
from lapsebook.operators.staging import stage_source
from lapsebook.operators.usage import join_booked_hours, aggregate_booked_hours
from lapsebook.plans import layers
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.schemas import LESSONS, PAYMENTS, STUDENTS, TIMESTAMP_TYPE
from lapsebook.sources.tables import Locations, Sources, read_sources


def positions_on(usage: DataFrame, settings: Settings, as_of: date) -> DataFrame:
    """Return a point-in-time snapshot of each payment, using the curves known on ``as_of``."""
    settings = settings.on(as_of)
    usage = flag_closed(usage, as_of)
    curves = build_segment_curves(usage, settings)
    return build_current_snapshots(join_segment_values(usage, curves), settings)


class Models:
    """The published models and their internal tables, each planned lazily on first access."""

    def __init__(self, sources: Sources, settings: Settings = DEFAULTS) -> None:
        self.spark = sources.payments.sparkSession
        self.sources = sources
        self.settings = settings

    @classmethod
    def load(
        cls, spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
    ) -> Models:
        return cls(read_sources(spark, locations), settings)

    @cached_property
    def students(self) -> DataFrame:
        return stage_source(self.sources.students, STUDENTS)

    @cached_property
    def payments(self) -> DataFrame:
        return stage_source(self.sources.payments, PAYMENTS)

    @cached_property
    def lessons(self) -> DataFrame:
        return stage_source(self.sources.lessons, LESSONS)

    @cached_property
    def timelines(self) -> OrderedGroups:
        """Payments and bookings grouped by student, for running totals over both."""
        return build_student_timelines(self.payments, self.lessons)

    @cached_property
    def intervals(self) -> DataFrame:
        """Each payment's cycle bounds and closed flag, computed without a shuffle."""
        bounds = build_cycle_intervals(self.payments, self.settings.cycle_days)
        return flag_closed(bounds, self.settings.as_of)

    @cached_property
    def cycles(self) -> DataFrame:
        """The intervals with their renewal flag, for callers that do not need the cycle number."""
        return flag_renewals(self.intervals, self.intervals)

    @cached_property
    def labelled_cycles(self) -> DataFrame:
        """``cycles`` enriched with student attributes, which are joined first to save a shuffle."""
        return flag_renewals(
            attach_students(self.intervals, self.students), self.intervals
        )

    @cached_property
    def _booked(self) -> DataFrame:
        return aggregate_booked_hours(
            self.payments, self.lessons, self.settings.cycle_days
        )

    def with_booked(self, cycles: DataFrame) -> DataFrame:
        """Add the ``booked`` array to any DataFrame with one row per payment."""
        return join_booked_hours(cycles, self._booked, self.settings.cycle_days)

    @cached_property
    def usage(self) -> DataFrame:
        """One row per payment with its cycle and its booked hours by day."""
        return self.with_booked(self.cycles)

    def usage_started_in(self, start_date: Column, end_date: Column) -> DataFrame:
        """Return usage for cycles starting in an inclusive date range, skipping other bookings."""
        cycle_days = self.settings.cycle_days
        cycles = self.intervals.filter(
            F.col("cycle_start_date").between(start_date, end_date)
        )
        start_ts, end_ts = (
            day.cast(TIMESTAMP_TYPE)
            for day in (start_date, F.date_add(end_date, cycle_days + 1))
        )
        # Native timestamps need no parsing, so their filter can be pushed down to the file scan.
        is_timestamp = (
            dict(self.sources.lessons.dtypes)[LESSONS.time_field.raw] == TIMESTAMP_TYPE
        )
        lessons = (
            self.lessons
            if is_timestamp
            else prevent_filter_pushdown(self.lessons, "booked_at")
        )
        lessons = lessons.filter(
            (F.col("booked_at") >= start_ts) & (F.col("booked_at") < end_ts)
        )
        booked = aggregate_booked_hours(
            cycles.withColumnRenamed("cycle_start", "payment_at"), lessons, cycle_days
        )
        return join_booked_hours(
            flag_renewals(cycles, self.intervals), booked, cycle_days
        )

    def settled_of(self, cycles: DataFrame) -> DataFrame:
        """Return usage and actual breakage for the closed cycles that have a plan and a price."""
        has_actual = (
            "is_closed AND plan_hours IS NOT NULL AND price_per_hour_usd IS NOT NULL"
        )
        return add_settlement_columns(
            self.with_booked(cycles.filter(has_actual)), self.settings
        )

    @cached_property
    def settled(self) -> DataFrame:
        return self.settled_of(self.cycles)

    @cached_property
    def curves(self) -> DataFrame:
        """One row per segment with its burn curve."""
        return build_segment_curves(self.usage, self.settings)

    def current_of(self, cycles: DataFrame) -> DataFrame:
        """Return the current snapshot of each given cycle that has started or has no start date."""
        usage = join_segment_values(self.with_booked(cycles), self.curves)
        return build_current_snapshots(usage, self.settings)

    def daily_of(self, cycles: DataFrame) -> DataFrame:
        """Return daily snapshots of each given cycle up to the reporting date."""
        usage = join_segment_values(self.with_booked(cycles), self.curves)
        return daily_positions(usage, self.settings)

    @cached_property
    def current(self) -> DataFrame:
        return self.current_of(self.cycles)

    @cached_property
    def daily(self) -> DataFrame:
        return self.daily_of(self.cycles)

    @cached_property
    def payment_cycles(self) -> DataFrame:
        return payment_cycles(self.payments, self.settings)

    @cached_property
    def lesson_cycles(self) -> DataFrame:
        return lesson_cycles(self.lessons, self.intervals, self.settings.cycle_days)

    @cached_property
    def daily_progress(self) -> DataFrame:
        return daily_progress(self.usage, self.settings)

    @cached_property
    def burn_curves(self) -> DataFrame:
        return explode_curves_by_day(self.curves)

    @cached_property
    def mart(self) -> DataFrame:
        return self.daily_of(self.labelled_cycles).select(*MART_COLUMNS)

    def __getitem__(self, name: str) -> DataFrame:
        """Look up a source or model by its published name."""
        for source, raw in self.sources.items():
            if name == source.name:
                return raw
            if name == source.staging_model:
                return stage_source(raw, source)
        attributes = {
            layers.PAYMENT_CYCLES: "payment_cycles",
            layers.LESSON_CYCLES: "lesson_cycles",
            layers.DAILY_PROGRESS: "daily_progress",
            layers.BURN_CURVES: "burn_curves",
            layers.MART: "mart",
        }
        return getattr(self, attributes[name])
