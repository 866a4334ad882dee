"""Streaming jobs in which payments and bookings both arrive as streams, in either order."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.frames import cached, union_all
from lapsebook.functions.amounts import (
    BREAKAGE_TYPE,
    COMMISSION_TYPE,
    HOURS_TYPE,
    to_hours,
)
from lapsebook.functions.dates import to_calendar_date
from lapsebook.operators.assignment import (
    filter_cycles_with_bookings,
    join_cycles,
    lesson_cycles,
)
from lapsebook.operators.cycles import build_cycle_intervals, flag_closed
from lapsebook.operators.mart import compute_commission, add_settlement_columns
from lapsebook.operators.staging import stage_source
from lapsebook.operators.usage import join_booked_hours, aggregate_booked_hours
from lapsebook.session import run_concurrently
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.patched import PatchedTable
from lapsebook.sources.schemas import LESSONS, PAYMENTS
from lapsebook.sources.scratch import materialize, scratch_scope
from lapsebook.streaming.job import StreamJob, is_pending
from lapsebook.streaming.received import Reach, Received

ASSIGNMENT_SCHEMA = (
    "lesson_id bigint, student_id bigint, booked_at timestamp_ntz, booked_date date,"
    " hours_booked decimal(10,2), payment_id bigint"
)

LEDGER_SCHEMA = (
    f"payment_id bigint, student_id bigint, close_date date, hours_booked_to_date {HOURS_TYPE},"
    f" commission_revenue_usd {COMMISSION_TYPE}, actual_breakage_usd {BREAKAGE_TYPE}"
)


class TwoStreamJob(StreamJob):
    """Reads both streams in one query, so that each micro-batch advances them consistently."""

    inputs = {PAYMENTS.name: PAYMENTS.raw_schema, LESSONS.name: LESSONS.raw_schema}

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder)
        self.require_unchanged(
            cycle_days=settings.cycle_days, rate=settings.commission_rate
        )
        self.settings = settings
        self.payments = Received(self, PAYMENTS)
        self.lessons = Received(self, LESSONS)

    @abstractmethod
    def update(
        self, payments: DataFrame, lessons: DataFrame, scope: Reach, batch_id: int
    ) -> None:
        """Apply the new rows. ``scope`` covers all existing rows that they can affect."""

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return union_all(
            stage_source(streams[source.name], source).withColumn(
                "is_payment", F.lit(source is PAYMENTS)
            )
            for source in (PAYMENTS, LESSONS)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        payments = batch.filter("is_payment").select(*PAYMENTS.staged_columns)
        lessons = batch.filter("NOT is_payment").select(*LESSONS.staged_columns)
        scope = Reach.of(batch, "coalesce(payment_at, booked_at)")
        self.update(
            payments, lessons, scope.widened(self.settings.cycle_days), batch_id
        )
        rows_by_log = {self.payments: payments, self.lessons: lessons}
        run_concurrently(
            self.spark, lambda log: log.record(rows_by_log[log], batch_id), rows_by_log
        )


class AssignLessons(TwoStreamJob):
    """Assigns bookings to cycles, buffering unmatched ones indefinitely until their payment arrives.

    Assignments are never retracted, so the assignment table is append-only.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder, settings)
        self._assigned = self.table(
            "assigned", ASSIGNMENT_SCHEMA, by_month_of="booked_date"
        )
        self._waiting = Received(self, LESSONS, "waiting")

    def update(
        self, payments: DataFrame, lessons: DataFrame, scope: Reach, batch_id: int
    ) -> None:
        days = self.settings.cycle_days
        new_cycles = build_cycle_intervals(payments, days)
        all_cycles = build_cycle_intervals(
            self.payments.within(scope).unionByName(payments), days
        )
        incoming = self._match(lessons, all_cycles)
        if is_pending(self._assigned, batch_id):
            late_matches = lesson_cycles(
                self.lessons.within(scope), new_cycles, days, "inner"
            )
            matched = incoming.filter("is_matched").drop("is_matched")
            self._assigned.append(late_matches.unionByName(matched), batch_id=batch_id)
        if is_pending(self._waiting.table, batch_id):
            # Rewrite only the month partitions in which a buffered booking now matches a payment.
            resolved = join_cycles(
                self._waiting.within(scope), new_cycles, days, "left_semi"
            )
            months = Reach.of(resolved, "booked_at").months
            still_unmatched = join_cycles(
                self._waiting.table.read(months), new_cycles, days, "left_anti"
            )
            new_unmatched = incoming.filter("NOT is_matched").select(*lessons.columns)
            self._waiting.record(
                union_all([still_unmatched, new_unmatched]), batch_id, replacing=months
            )

    def _match(self, lessons: DataFrame, cycles: DataFrame) -> DataFrame:
        """Left join bookings to cycles, returning matched and unmatched rows from a single join."""
        intervals = cycles.selectExpr(
            "payment_id", "student_id", "cycle_start", "cycle_end_exclusive"
        )
        joined = join_cycles(
            lessons, intervals, self.settings.cycle_days, "left"
        ).selectExpr(
            *lessons.columns, "payment_id", "cycle_start IS NOT NULL AS is_matched"
        )
        return materialize(joined, "arrived").withColumn(
            "booked_date", to_calendar_date("booked_at")
        )

    def result(self) -> DataFrame:
        unmatched = self._waiting.read().withColumn(
            "booked_date", to_calendar_date("booked_at")
        )
        return union_all([self._assigned.read(), unmatched])


class SettleCycles(TwoStreamJob):
    """Maintains a ledger of cycles closed by ``as_of``, restating them for late-arriving bookings.

    When caught up with a later ``as_of``, it also settles the cycles that have closed since.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder, settings)
        self._ledger = PatchedTable(
            spark, f"{folder}/ledger", "payment_id", LEDGER_SCHEMA
        )

    @property
    def _settled_until(self) -> date:
        return date.fromisoformat(
            self._ledger.notes.get("as_of", str(self.settings.as_of))
        )

    def update(
        self, payments: DataFrame, lessons: DataFrame, scope: Reach, batch_id: int
    ) -> None:
        if not is_pending(self._ledger, batch_id):
            return
        days = self.settings.cycle_days
        restated = filter_cycles_with_bookings(
            build_cycle_intervals(self.payments.within(scope), days), lessons, days
        )
        cycles = restated.unionByName(build_cycle_intervals(payments, days))
        all_lessons = self.lessons.within(scope).unionByName(lessons)
        self._settle(cycles, all_lessons, self._settled_until, batch_id)

    @scratch_scope()
    def advance(self) -> None:
        """Settle the cycles that closed between the ledger's date and ``as_of``.

        Call only while the stream is stopped with no unfinished batch, e.g. after ``catch_up``.
        """
        since = self._settled_until
        as_of = self.settings.as_of
        days = self.settings.cycle_days
        if as_of <= since:
            return
        scope = Reach.between(since - timedelta(days=days - 1), as_of)
        candidate_cycles = build_cycle_intervals(self.payments.within(scope), days)
        self._settle(
            candidate_cycles,
            self.lessons.within(scope),
            as_of,
            self._ledger.notes["batch_id"],
        )

    def catch_up(self, input_dir: str, max_files: int | None = None) -> None:
        super().catch_up(input_dir, max_files)
        self.advance()

    def _settle(
        self, cycles: DataFrame, lessons: DataFrame, as_of: date, batch_id: int
    ) -> None:
        days = self.settings.cycle_days
        hours = to_hours(F.element_at("booked", -1))
        with cached(flag_closed(cycles, as_of).filter("is_closed")) as closed:
            payments = closed.withColumnRenamed("cycle_start", "payment_at")
            usage = join_booked_hours(
                closed, aggregate_booked_hours(payments, lessons, days), days
            )
            entries = add_settlement_columns(usage, self.settings).withColumns(
                {
                    "hours_booked_to_date": hours,
                    "commission_revenue_usd": compute_commission(hours),
                }
            )
            self._ledger.replace_keys(
                closed, entries, batch_id=batch_id, as_of=str(as_of)
            )

    def result(self) -> DataFrame:
        return self._ledger.read()
