"""Data quality rules. Each returns its violations and passes when there are none."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsebook.functions.amounts import HOURS_TYPE
from lapsebook.functions.dates import to_calendar_date
from lapsebook.operators.cycles import add_cycle_numbers
from lapsebook.operators.ordered import OrderedGroups
from lapsebook.sources.scratch import materialize


def _count_by(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(column).agg(F.count("*").alias("n_records"))


def repeated_values(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their counts in ``n_records``."""
    return _count_by(rows.filter(f"{column} IS NOT NULL"), column).filter(
        "n_records > 1"
    )


def daily_key_parts(column: str) -> tuple[str, str]:
    """Return SQL for the prefix and day bitmask of a string key with a two-digit day suffix.

    Keys that differ only in their last two characters share a prefix. A prefix can have duplicates
    only if it has more rows than set bits, which can be detected without shuffling every row.
    """
    # Binary values can be sliced at any offset directly; strings must be scanned from the start.
    binary_key = f"binary({column})"
    bit_index = f"coalesce(try_cast(string(substr({binary_key}, -2)) AS int), 0)"
    return (
        f"substr({binary_key}, 1, octet_length({column}) - 2)",
        f"shiftleft(1L, {bit_index})",
    )


def repeated_daily_keys(rows: DataFrame, column: str) -> DataFrame:
    """Find duplicate day-suffixed keys, checking only prefixes with more rows than set bits."""
    prefix, day_mask = daily_key_parts(column)
    candidate_prefixes = (
        rows.groupBy(F.expr(prefix).alias("suspect"))
        .agg(F.expr(f"count({column}) > bit_count(bit_or({day_mask})) AS is_overfull"))
        .filter("is_overfull")
    )
    materialized_prefixes = materialize(candidate_prefixes, "suspect-keys")
    if materialized_prefixes.isEmpty():
        return repeated_values(rows.filter("false"), column)
    return repeated_values(
        rows.join(materialized_prefixes, F.expr(f"{prefix} = suspect"), "left_semi"),
        column,
    )


def find_unexpected_values(
    rows: DataFrame, column: str, accepted_values: Sequence[int | str]
) -> DataFrame:
    """Return non-null values not in ``accepted_values``, with their counts in ``n_records``."""
    return _count_by(rows, column).filter(~F.col(column).isin(*accepted_values))


def find_orphan_rows(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return rows whose non-null ``column`` has no parent. Only distinct keys are shuffled."""
    unmatched_keys = (
        child_df.select(column).dropna().distinct().join(parent_df, column, "left_anti")
    )
    return child_df.join(
        materialize(unmatched_keys, "unknown-values"), column, "left_semi"
    )


def find_noncontiguous_renewals(cycles: DataFrame) -> DataFrame:
    """Return renewals whose start date differs from the previous cycle's end date.

    Compares dates rather than timestamps because billing routinely runs a second early or late.
    """
    return (
        add_cycle_numbers(cycles, OrderedGroups(cycles, "student_id"))
        .filter(to_calendar_date("previous_cycle_end") != F.col("cycle_start_date"))
        .select(
            "payment_id",
            "student_id",
            "cycle_number",
            "cycle_start",
            "previous_cycle_end",
        )
    )


def sum_assigned_hours(assignments: DataFrame) -> DataFrame:
    """Sum assigned hours per payment, including future bookings; null if all hours are null."""
    return (
        assignments.filter("payment_id IS NOT NULL")
        .groupBy("payment_id")
        .agg(F.sum("hours_booked").cast(HOURS_TYPE).alias("total_hours_booked"))
    )


def find_overbooked_payments(totals: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return payments whose ``total_hours_booked`` exceeds ``plan_hours``."""
    plans = cycles.select("payment_id", "plan_hours")
    return totals.join(plans, "payment_id").filter("total_hours_booked > plan_hours")


def current_rows_per_payment(mart: DataFrame) -> DataFrame:
    """Count current snapshot rows per payment, omitting payments with none."""
    return (
        mart.filter("is_current_snapshot")
        .groupBy("payment_id")
        .agg(F.count("*").alias("current_snapshot_rows"))
    )


def find_invalid_snapshot_counts(
    mart: DataFrame, cycles: DataFrame, as_of: date
) -> DataFrame:
    """Return payments started by ``as_of`` that do not have exactly one current row in the mart.

    Left-joins from the cycles to also catch payments that are missing from the mart entirely.
    """
    return (
        cycles.filter(F.col("cycle_start_date") <= F.lit(as_of))
        .join(current_rows_per_payment(mart), "payment_id", "left")
        .selectExpr(
            "payment_id", "coalesce(current_snapshot_rows, 0) AS current_snapshot_rows"
        )
        .filter("current_snapshot_rows <> 1")
    )
