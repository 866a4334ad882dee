"""Streaming jobs that need no billing cycles: staging, daily totals and student upserts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.feeds.merge import MergedSource
from lapsebook.frames import null_safe_join
from lapsebook.functions.amounts import HOURS_TYPE, to_hours, to_hundredths
from lapsebook.functions.dates import to_calendar_date
from lapsebook.operators.mart import attach_students
from lapsebook.operators.staging import stage_source, staging_select_list
from lapsebook.quality.quarantine import is_unreadable
from lapsebook.sources.schemas import LESSONS, STUDENTS
from lapsebook.streaming.job import StreamJob, is_pending
from lapsebook.streaming.received import Reach, Received


class StageLessons(StreamJob):
    """Stages and deduplicates incoming bookings, and quarantines those with unparseable values.

    Duplicates share a student and booking time, so the lookup is limited to those in the batch.
    """

    inputs = {LESSONS.name: LESSONS.raw_schema}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.staged = Received(self, LESSONS)
        self.rejects = self.table("rejected", LESSONS.raw_schema)

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        raw = streams[LESSONS.name]
        rejected_expr = (
            f"IF({is_unreadable(raw, LESSONS)}, struct(*), NULL) AS rejected"
        )
        return raw.selectExpr(*staging_select_list(raw, LESSONS), rejected_expr)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_pending(self.rejects, batch_id):
            rejected = batch.filter("rejected IS NOT NULL").select("rejected.*")
            self.rejects.append(rejected.hint("rebalance"), batch_id=batch_id)
        if is_pending(self.staged.table, batch_id):
            valid = batch.filter("rejected IS NULL").drop("rejected")
            existing = self.staged.within(Reach.of(valid, "booked_at"))
            # Find duplicates with a semi join first, so that a small batch can be broadcast.
            deduplicated = valid.distinct()
            duplicates = null_safe_join(
                existing, deduplicated, existing.columns, "left_semi"
            )
            new_rows = null_safe_join(
                deduplicated, duplicates, existing.columns, "left_anti"
            )
            self.staged.record(new_rows, batch_id)

    def result(self) -> DataFrame:
        return self.staged.read()


class DailyBookings(StreamJob):
    """Maintains booking counts and total hours per booking date and country."""

    inputs = {LESSONS.name: LESSONS.raw_schema}

    def __init__(self, spark: SparkSession, folder: str, students: DataFrame) -> None:
        super().__init__(spark, folder)
        self._students = students
        self._totals = self.table(
            "totals",
            f"booked_date date, country_code string, n_lessons bigint, total_hours_booked {HOURS_TYPE}",
        )

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return stage_source(streams[LESSONS.name], LESSONS).drop("lesson_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_pending(self._totals, batch_id):
            return
        # Pre-aggregate to one row per student and date so a pooled account cannot skew the join.
        per_student = batch.groupBy(
            "student_id", to_calendar_date("booked_at").alias("booked_date")
        ).agg(
            F.count("*").alias("n_lessons"),
            to_hours(F.sum(to_hundredths("hours_booked"))).alias("total_hours_booked"),
        )
        existing = self._totals.read()
        batch_students = self._students.join(
            batch.select("student_id").distinct(), "student_id", "semi"
        )
        increments = attach_students(
            per_student.filter("booked_date IS NOT NULL"), batch_students
        )
        totals = (
            existing.unionByName(increments.select(*existing.columns))
            .groupBy("booked_date", "country_code")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_lessons", "total_hours_booked")
                )
            )
        )
        self._totals.replace(totals, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self._totals.read()


class UpsertStudents(StreamJob):
    """Merges the student change feed into a stored copy of the students table."""

    inputs = {STUDENTS.feed: STUDENTS.feed_schema}

    def __init__(
        self, spark: SparkSession, folder: str, raw_students: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.students = MergedSource(spark, folder, STUDENTS)
        if not self.students.exists:
            self.students.seed(raw_students)

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return streams[STUDENTS.feed]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.students.apply(batch)

    def result(self) -> DataFrame:
        return self.students.read()
