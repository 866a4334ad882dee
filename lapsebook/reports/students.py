"""Reports on settled breakage by student profile, rank and cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.functions.amounts import (
    BREAKAGE_TYPE,
    PAID_TYPE,
    safe_divide,
    sum_or_zero,
    to_hours,
)
from lapsebook.functions.dates import truncate_to_month
from lapsebook.operators.mart import (
    attach_students,
    compute_commission,
    add_settlement_columns,
)
from lapsebook.operators.ordered import scan_with_range_partitions, row_count, total
from lapsebook.plans.models import Models
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.scratch import materialize
from lapsebook.sources.tables import Locations

PROFILE_COLUMNS = ("persona", "first_subject", "plan_hours")


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def breakage_by_profile(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate settled breakage by persona, subject and plan size, with all subtotals."""
    models = Models.load(spark, data, settings)
    # Pre-aggregate by student and plan, because the cube expands each input row into eight.
    per_student = (
        models.settled_of(models.intervals)
        .groupBy("student_id", "plan_hours")
        .agg(
            F.count("*").alias("n_payments"),
            *_sum_columns("paid_usd", "actual_breakage_usd"),
        )
    )
    grouped_by = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in PROFILE_COLUMNS)
    )
    return (
        attach_students(per_student, models.students)
        .cube(*PROFILE_COLUMNS)
        .agg(
            grouped_by.alias("grouped_by"),
            F.count_distinct("student_id").alias("n_students"),
            *_sum_columns("n_payments", "paid_usd", "actual_breakage_usd"),
        )
        .select(
            "grouped_by",
            *PROFILE_COLUMNS,
            "n_payments",
            "n_students",
            "paid_usd",
            "actual_breakage_usd",
            safe_divide(F.col("actual_breakage_usd"), F.col("paid_usd")).alias(
                "breakage_rate"
            ),
        )
    )


def breakage_concentration(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank students by settled breakage and compute the cumulative share at each rank."""
    models = Models.load(spark, data, settings)
    commission = compute_commission(to_hours(F.element_at("booked", -1)))
    student_totals = materialize(
        models.settled_of(models.intervals.filter("student_id IS NOT NULL"))
        .withColumn("commission_revenue_usd", commission)
        .groupBy("student_id")
        .agg(
            F.count("*").alias("n_payments"),
            *_sum_columns("paid_usd", "commission_revenue_usd", "actual_breakage_usd"),
        ),
        "student-breakage",
    )
    breakage = F.col("actual_breakage_usd")
    total_breakage = student_totals.select(F.sum(breakage)).scalar()
    ranked = scan_with_range_partitions(
        student_totals,
        group=[],
        order=[breakage.desc(), F.asc("student_id")],
        folds={"n_ahead": row_count(), "breakage_ahead": total(breakage)},
    )
    return ranked.select(
        *student_totals.columns,
        F.expr("n_ahead + 1 AS student_rank"),
        safe_divide(F.col("breakage_ahead") + breakage, total_breakage).alias(
            "cumulative_share"
        ),
    )


def cohort_breakage(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute retention and settled breakage by signup month and cycle number."""
    models = Models.load(spark, data, settings)
    students_with_join_date = models.students.filter("joined_at IS NOT NULL")
    cohort_members = students_with_join_date.select(
        "student_id", truncate_to_month("joined_at").alias("join_month")
    )
    # Safe to broadcast: one row per calendar month.
    cohort_sizes = F.broadcast(
        cohort_members.groupBy("join_month").agg(F.count("*").alias("cohort_size"))
    )
    started_cycles = models.payment_cycles.filter(
        F.col("cycle_start_date") <= F.lit(settings.as_of)
    )
    settled_paid = F.expr("IF(actual_breakage_usd IS NULL, NULL, paid_usd)")
    return (
        add_settlement_columns(
            models.with_booked(started_cycles.join(cohort_members, "student_id")),
            settings,
        )
        .groupBy("join_month", "cycle_number")
        .agg(
            F.count("*").alias("n_payments"),
            sum_or_zero(settled_paid, PAID_TYPE).alias("settled_paid_usd"),
            sum_or_zero("actual_breakage_usd", BREAKAGE_TYPE).alias(
                "actual_breakage_usd"
            ),
        )
        .join(cohort_sizes, "join_month")
        .select(
            "join_month",
            "cycle_number",
            "cohort_size",
            "n_payments",
            F.expr("n_payments / cohort_size AS reached_share"),
            "settled_paid_usd",
            "actual_breakage_usd",
            safe_divide(F.col("actual_breakage_usd"), F.col("settled_paid_usd")).alias(
                "breakage_rate"
            ),
        )
    )
