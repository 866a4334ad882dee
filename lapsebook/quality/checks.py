"""Data quality check definitions: the rules applied to each table and their severity.

A primary key violation is an error, because nothing downstream of that table can be trusted. Any
other violation affects only its own row and is a warning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter, call

from pyspark.sql import DataFrame, SparkSession

from lapsebook.frames import create_literal_df
from lapsebook.functions.revenue import LINEAR, SEGMENT
from lapsebook.plans.layers import (
    BURN_CURVES,
    DAILY_PROGRESS,
    LESSON_CYCLES,
    MART,
    PAYMENT_CYCLES,
    STAGED_LESSONS,
    STAGED_PAYMENTS,
    STAGED_STUDENTS,
    TableProvider,
)
from lapsebook.quality import rules
from lapsebook.quality.tallies import CountInput, FailureCountSpec, count_tallies
from lapsebook.session import run_concurrently
from lapsebook.settings import Settings
from lapsebook.sources.schemas import ID_TYPE, LESSONS, PAYMENTS, SOURCES
from lapsebook.sources.scratch import scratch_scope

ERROR = "error"
WARN = "warn"
PASS = "pass"

REPORT_SCHEMA = (
    "model string, check_name string, column_name string, severity string,"
    " failures bigint, status string"
)

# The available plan sizes, in hours.
PLAN_SIZES = (4, 6, 8, 10, 12, 16, 20)

PRIMARY_KEYS = {
    **{source.name: source.key for source in SOURCES},
    **{source.staging_model: source.key for source in SOURCES},
    PAYMENT_CYCLES: "payment_id",
    LESSON_CYCLES: "lesson_id",
    DAILY_PROGRESS: "payment_snapshot_key",
    BURN_CURVES: "segment_day_key",
    MART: "payment_snapshot_key",
}

REQUIRED_COLUMNS = {
    PAYMENTS.name: ("student_id",),
    LESSONS.name: ("student_id",),
    STAGED_STUDENTS: ("joined_at",),
    STAGED_PAYMENTS: ("student_id", "payment_at", "plan_hours", "price_per_hour_usd"),
    STAGED_LESSONS: ("student_id", "booked_at", "hours_booked"),
    PAYMENT_CYCLES: ("student_id",),
    LESSON_CYCLES: ("payment_id",),
    MART: ("breakage_usd", "is_current_snapshot"),
}


@dataclass(frozen=True)
class Check:
    """A data quality rule applied to a model.

    ``rule`` is a SQL predicate matching invalid rows for row-level checks, and otherwise a
    function that returns the violations. ``tally`` counts them in a pass shared with other checks
    or, with ``only_screens``, is a pre-check for whether any can exist. ``also_reads`` lists tables
    that are not upstream of the model and so may be missing when failed checks block a build.
    """

    model: str
    name: str
    rule: str | Callable[[TableProvider, Settings], DataFrame]
    column: str | None = None
    severity: str = WARN
    also_reads: tuple[str, ...] = ()
    tally: Callable[[TableProvider, Settings], FailureCountSpec] | None = None
    only_screens: bool = False

    def violations(self, tables: TableProvider, settings: Settings) -> DataFrame:
        if isinstance(self.rule, str):
            return tables[self.model].filter(self.rule)
        return self.rule(tables, settings)

    def as_tally(
        self, tables: TableProvider, settings: Settings
    ) -> FailureCountSpec | None:
        if self.tally:
            return self.tally(tables, settings)
        if isinstance(self.rule, str):
            return FailureCountSpec((CountInput(self.model, self.rule),), "n")
        return None


def not_null(model: str, column: str, severity: str = WARN) -> Check:
    return Check(model, "not_null", f"{column} IS NULL", column, severity)


def unique(model: str, column: str) -> Check:
    is_daily = model in (DAILY_PROGRESS, MART)
    not_null_sql = f"{column} IS NOT NULL"
    find_duplicates = rules.repeated_daily_keys if is_daily else rules.repeated_values

    def rule(tables: TableProvider, _: Settings) -> DataFrame:
        return find_duplicates(tables[model], column)

    def build_count_spec(tables: TableProvider, _: Settings) -> FailureCountSpec:
        if is_daily:
            block, bit = rules.daily_key_parts(column)
            return FailureCountSpec(
                (CountInput(model, not_null_sql, text=block, bits=bit),),
                "int(n > bit_count(bits))",
            )
        if dict(tables[model].dtypes)[column] != ID_TYPE:
            return FailureCountSpec(
                (CountInput(model, not_null_sql, text=f"string({column})"),),
                "int(n > 1)",
            )
        # Staging leaves a typed ID unchanged, so a source reuses its staging model's count spec.
        target_model = next(
            (source.staging_model for source in SOURCES if source.name == model), model
        )
        return FailureCountSpec(
            (CountInput(target_model, not_null_sql, id=column),), "int(n > 1)"
        )

    return Check(
        model,
        "unique",
        rule,
        column,
        ERROR,
        tally=build_count_spec,
        only_screens=is_daily,
    )


def accepted_values(model: str, column: str, allowed: Sequence[int | str]) -> Check:
    def rule(tables: TableProvider, _: Settings) -> DataFrame:
        return rules.find_unexpected_values(tables[model], column, allowed)

    unexpected_sql = f"{column} NOT IN ({', '.join(map(repr, allowed))})"
    count_spec = FailureCountSpec(
        (CountInput(model, unexpected_sql, text=f"string({column})"),), "1"
    )
    return Check(model, "accepted_values", rule, column, tally=lambda *_: count_spec)


def student_foreign_key_check(model: str) -> Check:
    def rule(tables: TableProvider, _: Settings) -> DataFrame:
        return rules.find_orphan_rows(
            tables[model], tables[STAGED_STUDENTS], "student_id"
        )

    children = CountInput(model, "student_id IS NOT NULL", id="student_id")
    parents = CountInput(STAGED_STUDENTS, id="student_id", n="0", other="1")
    count_spec = FailureCountSpec((children, parents), "IF(other = 0, n, 0)")
    dependencies = (STAGED_STUDENTS,)
    return Check(
        model,
        "relationships",
        rule,
        "student_id",
        WARN,
        dependencies,
        tally=lambda *_: count_spec,
    )


def _find_noncontiguous_renewals(tables: TableProvider, _: Settings) -> DataFrame:
    return rules.find_noncontiguous_renewals(tables[PAYMENT_CYCLES])


def _find_overbooked_payments(tables: TableProvider, _: Settings) -> DataFrame:
    totals = rules.sum_assigned_hours(tables[LESSON_CYCLES])
    return rules.find_overbooked_payments(totals, tables[PAYMENT_CYCLES])


def _find_invalid_snapshot_counts(
    tables: TableProvider, settings: Settings
) -> DataFrame:
    return rules.find_invalid_snapshot_counts(
        tables[MART], tables[PAYMENT_CYCLES], settings.as_of
    )


def _snapshot_count_spec(_: TableProvider, settings: Settings) -> FailureCountSpec:
    started_cycles = CountInput(
        PAYMENT_CYCLES, f"cycle_start_date <= DATE '{settings.as_of}'", "payment_id"
    )
    current_snapshots = CountInput(
        MART, "is_current_snapshot", "payment_id", n="0", other="1"
    )
    return FailureCountSpec(
        (started_cycles, current_snapshots), "IF(other = 1 AND id IS NOT NULL, 0, n)"
    )


HOURS_BOOKED_POSITIVE = Check(
    STAGED_LESSONS, "hours_booked_positive", "hours_booked <= 0"
)
PLAN_HOURS_POSITIVE = Check(STAGED_PAYMENTS, "plan_hours_positive", "plan_hours <= 0")
BREAKAGE_NOT_NEGATIVE = Check(
    MART, "breakage_not_negative", "breakage_usd < 0 OR commission_revenue_usd < 0"
)

CHECKS = (
    *(unique(model, key) for model, key in PRIMARY_KEYS.items()),
    *(not_null(model, key, ERROR) for model, key in PRIMARY_KEYS.items()),
    *(
        not_null(model, column)
        for model, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ),
    accepted_values(STAGED_PAYMENTS, "plan_hours", PLAN_SIZES),
    accepted_values(MART, "method_used", (LINEAR, SEGMENT)),
    *(
        student_foreign_key_check(model)
        for model in (STAGED_PAYMENTS, STAGED_LESSONS, PAYMENT_CYCLES)
    ),
    HOURS_BOOKED_POSITIVE,
    PLAN_HOURS_POSITIVE,
    BREAKAGE_NOT_NEGATIVE,
    Check(PAYMENT_CYCLES, "cycles_contiguous", _find_noncontiguous_renewals),
    Check(LESSON_CYCLES, "no_overbooking", _find_overbooked_payments),
    Check(
        MART,
        "one_current_snapshot",
        _find_invalid_snapshot_counts,
        tally=_snapshot_count_spec,
    ),
)


def get_checks_by_name(name: str) -> list[Check]:
    return [check for check in CHECKS if check.name == name]


def group_checks_by_model(checks: Iterable[Check]) -> Iterator[tuple[str, list[Check]]]:
    """Group checks by the model that they read."""
    get_model = attrgetter("model")
    for model, group in groupby(sorted(checks, key=get_model), get_model):
        yield model, list(group)


def count_failures(
    spark: SparkSession,
    tables: TableProvider,
    settings: Settings,
    checks: Sequence[Check] = CHECKS,
) -> dict[Check, int]:
    """Count violations per check, running all count specs in one pass and the rest concurrently."""
    count_specs = {check: check.as_tally(tables, settings) for check in checks}

    def count_violations(check: Check) -> int:
        return check.violations(tables, settings).count()

    standalone_checks = [check for check in checks if count_specs[check] is None]
    tasks = [partial(count_tallies, tables, filter(None, count_specs.values()))]
    tasks += [partial(count_violations, check) for check in standalone_checks]
    with scratch_scope():
        counts_by_spec, *standalone_counts = run_concurrently(spark, call, tasks)
        failures = {
            check: counts_by_spec.get(count_specs[check]) for check in checks
        } | dict(zip(standalone_checks, standalone_counts))
        to_recount = [
            check for check in checks if check.only_screens and failures[check]
        ]
        return failures | dict(
            zip(to_recount, run_concurrently(spark, count_violations, to_recount))
        )


def build_check_report(spark: SparkSession, failures: Mapping[Check, int]) -> DataFrame:
    """Return one row per check with its violation count and status."""
    rows = (
        {
            "model": check.model,
            "check_name": check.name,
            "column_name": check.column,
            "severity": check.severity,
            "failures": count,
            "status": check.severity if count else PASS,
        }
        for check, count in failures.items()
    )
    return create_literal_df(spark, rows, REPORT_SCHEMA)
