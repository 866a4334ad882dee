"""Student label history (SCD Type 2) for point-in-time reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.frames import union_all
from lapsebook.operators.ordered import (
    OrderedGroups,
    max_aggregate,
    min_aggregate,
    row_count,
)
from lapsebook.sources.schemas import STUDENT_LABEL_COLUMNS, STUDENTS
from lapsebook.sources.scratch import create_scratch_folder
from lapsebook.sources.stored import StoredTable
from lapsebook.sources.tables import Locations, read_source, read_table


def build_label_versions(students: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per student and label version. No-op changes do not create a version."""
    labels_sql = ", ".join(
        f"IF(is_deleted, NULL, {label}) AS {label}" for label in STUDENT_LABEL_COLUMNS
    )
    state_sql = f"struct(is_deleted, {labels_sql}) AS state"
    initial_load = students.withColumn("is_deleted", F.lit(False)).selectExpr(
        "student_id", state_sql
    )
    changes = feed.filter("student_id IS NOT NULL").selectExpr(
        "student_id", state_sql, "change_id AS from_change_id", "received_at"
    )
    # The initial load row has a null change id, so it sorts before all of the student's changes.
    order_by = ["from_change_id"]
    student_groups = OrderedGroups(union_all([initial_load, changes]), "student_id")

    states = student_groups.over_earlier(
        union_all([initial_load, changes.distinct()]),
        order_by,
        previous=max_aggregate(F.struct("from_change_id", "state")),
    )
    versions = states.filter("NOT state <=> previous.state").drop("previous")
    numbered = student_groups.over_earlier(versions, order_by, n_earlier=row_count())
    return student_groups.over_later(
        numbered, order_by, to_change_id=min_aggregate(F.col("from_change_id"))
    ).selectExpr(
        "student_id",
        "n_earlier + 1 AS version_number",
        "state.*",
        "from_change_id",
        "received_at",
        "to_change_id",
        "to_change_id IS NULL AS is_current",
    )


def student_history(
    spark: SparkSession, data: Locations, path: str | None = None
) -> DataFrame:
    """Write the students' label history to ``path``, or to scratch space, and return it."""
    versions = build_label_versions(
        read_source(spark, data, STUDENTS), read_table(spark, data, STUDENTS.feed)
    )
    return StoredTable(
        spark, path or create_scratch_folder(spark, "student-history")
    ).replace(versions)
