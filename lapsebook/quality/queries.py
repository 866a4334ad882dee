"""Data quality queries: a summary report of all checks, and the violations of each check."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import starmap
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.frames import union_all
from lapsebook.functions.amounts import to_hours
from lapsebook.operators.assignment import count_covering_cycles
from lapsebook.operators.usage import join_booked_hours, aggregate_booked_hours
from lapsebook.plans import layers
from lapsebook.plans.models import Models
from lapsebook.quality import checks, rules
from lapsebook.quality.tallies import CountInput, FailureCountSpec
from lapsebook.session import run_concurrently
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.schemas import LESSONS, PAYMENTS, Source
from lapsebook.sources.scratch import materialize, scratch_scope
from lapsebook.sources.tables import Locations

# The first of these columns present in a table is used as its record ID.
RECORD_ID_COLUMNS = ("lesson_id", "payment_id", "student_id")

ASSIGNMENT_COUNTS = "assignment_counts"

# Assignment checks, keyed by name and column, rewritten against tables with at most one row per
# booking or payment. The assignments table itself fans out when cycles overlap.
_ASSIGNMENT_COUNT_SPECS = {
    ("unique", "lesson_id"): FailureCountSpec(
        (
            CountInput(
                ASSIGNMENT_COUNTS, "lesson_id IS NOT NULL", id="lesson_id", n="n_rows"
            ),
        ),
        "int(n > 1)",
    ),
    ("not_null", "lesson_id"): FailureCountSpec(
        (CountInput(ASSIGNMENT_COUNTS, "lesson_id IS NULL", n="n_rows"),), "n"
    ),
    ("not_null", "payment_id"): FailureCountSpec(
        (CountInput(ASSIGNMENT_COUNTS, "is_orphan", n="n_rows"),), "n"
    ),
    ("no_overbooking", None): FailureCountSpec(
        (CountInput(layers.CYCLE_USAGE, "total_hours_booked > plan_hours"),), "n"
    ),
}


def _record_id_sql(df: DataFrame) -> str:
    column = next((name for name in RECORD_ID_COLUMNS if name in df.columns), "NULL")
    return f"try_cast({column} AS bigint) AS record_id"


def _find_violations(
    spark: SparkSession,
    tables: layers.TableProvider,
    settings: Settings,
    selected_checks: Sequence[checks.Check],
) -> dict[checks.Check, DataFrame]:
    violations = run_concurrently(
        spark, lambda check: check.violations(tables, settings), selected_checks
    )
    return dict(zip(selected_checks, violations))


def _union_invalid_values(
    violations: Mapping[checks.Check, DataFrame], value_column: str
) -> DataFrame:
    return union_all(
        df.selectExpr(
            f"'{check.model}' AS model",
            f"'{check.column}' AS column_name",
            f"CAST({check.column} AS string) AS {value_column}",
            "n_records",
        )
        for check, df in violations.items()
    )


def _build_booked_with_total(models: Models) -> DataFrame:
    """Compute ``booked`` and ``total_hours_booked`` for payments with any non-null booked hours."""
    cycle_days = models.settings.cycle_days
    booked = aggregate_booked_hours(
        models.payments, models.lessons.filter("hours_booked IS NOT NULL"), cycle_days
    )
    return booked.withColumn(
        "total_hours_booked", to_hours(F.col("booked")[cycle_days])
    )


def _build_tables_without_assignments(models: Models) -> dict[str, DataFrame]:
    """Build every table except the assignments, materializing cycle usage once."""
    cycles = models.payment_cycles
    cycle_days = models.settings.cycle_days
    usage = materialize(
        join_booked_hours(cycles, _build_booked_with_total(models), cycle_days), "usage"
    )
    tables = {
        layers.PAYMENT_CYCLES: usage.select(*cycles.columns),
        layers.CYCLE_USAGE: usage,
    }
    return layers.derive_tables_from_usage(
        layers.build_source_tables(models.sources) | tables, models.settings
    )


def _count_assignments(models: Models) -> DataFrame:
    """Count each booking's assignment rows as ``n_rows``, without building the assignments."""
    cycle_lengths = [models.settings.cycle_days]
    timelines = models.timelines
    group_keys = ("student_id", "booked_at", "lesson_id")
    unit_counts = models.lessons.selectExpr(*group_keys, "1L AS count")
    bookings = timelines.merge_ties(
        unit_counts, lambda df: df.groupBy(*group_keys).count()
    )
    coverage = count_covering_cycles(
        bookings, models.payments, cycle_lengths, timelines, ["lesson_id"]
    )
    return coverage.selectExpr(
        "lesson_id",
        "n_cycles[0] = 0 AS is_orphan",
        "count * greatest(n_cycles[0], 1) AS n_rows",
    )


def _use_assignment_counts(check: checks.Check) -> checks.Check:
    if check.model != layers.LESSON_CYCLES:
        return check
    return replace(
        check, tally=lambda *_: _ASSIGNMENT_COUNT_SPECS[check.name, check.column]
    )


def _materialize_sources(models: Models) -> Models:
    """Return models backed by materialized, typed payments and bookings to avoid reparsing them."""

    def materialize_source(source: Source) -> DataFrame:
        return materialize(
            models[source.staging_model].toDF(*source.raw_columns), source.name
        )

    payments, lessons = run_concurrently(
        models.spark, materialize_source, (PAYMENTS, LESSONS)
    )
    return Models(
        models.sources._replace(payments=payments, lessons=lessons), models.settings
    )


@scratch_scope()
def quality_report(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the result of every source and model check without publishing any tables.

    Booking-to-cycle assignments are counted rather than built, which avoids a row explosion
    when many of an account's cycles overlap.
    """
    raw_models = Models.load(spark, data, settings)
    models = _materialize_sources(raw_models)
    steps = [
        partial(_build_tables_without_assignments, models),
        lambda: materialize(_count_assignments(models), ASSIGNMENT_COUNTS),
    ]
    tables, counts = run_concurrently(spark, call, steps)
    tables[ASSIGNMENT_COUNTS] = counts
    tables |= {source.name: raw_df for source, raw_df in raw_models.sources.items()}
    rewritten_checks = [_use_assignment_counts(check) for check in checks.CHECKS]
    return checks.build_check_report(
        spark, checks.count_failures(spark, tables, settings, rewritten_checks)
    )


def check_unique(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return duplicate key values in any source or model."""
    models = Models.load(spark, data, settings)
    checks_by_model = {
        check.model: check for check in checks.get_checks_by_name("unique")
    }
    assignment_check = checks_by_model.pop(layers.LESSON_CYCLES)
    violations = _find_violations(
        spark,
        _build_tables_without_assignments(models),
        settings,
        [*checks_by_model.values()],
    )
    counts = (
        _count_assignments(models)
        .groupBy("lesson_id")
        .agg(F.sum("n_rows").alias("n_records"))
    )
    violations[assignment_check] = counts.filter(
        "lesson_id IS NOT NULL AND n_records > 1"
    )
    return _union_invalid_values(violations, "key_value")


def check_accepted_values(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return plan sizes and estimation methods that are not among the accepted values."""
    models = Models.load(spark, data, settings)
    selected_checks = checks.get_checks_by_name("accepted_values")
    return _union_invalid_values(
        _find_violations(spark, models, settings, selected_checks), "found_value"
    )


def check_relationships(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return payments, bookings and cycles that reference an unknown student."""
    models = Models.load(spark, data, settings)
    selected_checks = checks.get_checks_by_name("relationships")
    return union_all(
        df.selectExpr(f"'{check.model}' AS model", _record_id_sql(df), "student_id")
        for check, df in _find_violations(
            spark, models, settings, selected_checks
        ).items()
    )


def check_hours_booked_positive(spark: SparkSession, data: Locations) -> DataFrame:
    """Return bookings with zero or negative hours."""
    return checks.HOURS_BOOKED_POSITIVE.violations(Models.load(spark, data), DEFAULTS)


def check_plan_hours_positive(spark: SparkSession, data: Locations) -> DataFrame:
    """Return payments with zero or negative plan hours."""
    return checks.PLAN_HOURS_POSITIVE.violations(Models.load(spark, data), DEFAULTS)


def check_cycles_contiguous(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return renewals that overlap the previous cycle or leave a gap after it."""
    return rules.find_noncontiguous_renewals(
        Models.load(spark, data, settings).intervals
    )


def check_no_overbooking(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return payments with more hours booked than purchased.

    Uses cycle usage, which unlike the assignments table does not fan out when cycles overlap.
    """
    models = Models.load(spark, data, settings)
    return rules.find_overbooked_payments(
        _build_booked_with_total(models).drop("booked"), models.payments
    )


def check_breakage_not_negative(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return mart rows with negative breakage or negative commission."""
    violations = checks.BREAKAGE_NOT_NEGATIVE.violations(
        Models.load(spark, data, settings), settings
    )
    return violations.select(
        "payment_id", "snapshot_date", "breakage_usd", "commission_revenue_usd"
    )


def current_rows_per_payment(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows per payment that a dashboard filtering on the current flag would see."""
    return rules.current_rows_per_payment(Models.load(spark, data, settings).mart)
