"""Formulas for commission revenue and for estimated and actual breakage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsebook.functions.amounts import BREAKAGE_TYPE, COMMISSION_TYPE

LINEAR = "linear"
SEGMENT = "segment"


def _unused_hours_value(
    plan_hours: Column, projected_hours: Column, price: Column
) -> Column:
    return (plan_hours - F.least(plan_hours, projected_hours)) * price


def linear_estimate(
    plan_hours: Column,
    booked_hours: Column,
    price: Column,
    day: Column,
    cycle_days: Column,
) -> Column:
    """Estimate breakage by extrapolating the payment's booking rate. Day 0 counts as elapsed."""
    return _unused_hours_value(plan_hours, booked_hours / (day + 1) * cycle_days, price)


def segment_estimate(
    plan_hours: Column,
    booked_hours: Column,
    price: Column,
    share_today: Column,
    share_final: Column,
) -> Column:
    """Estimate breakage assuming the remaining bookings follow the segment's burn curve.

    If the curve is missing or decreasing, no further bookings are expected.
    """
    remaining_share = F.greatest(share_final - share_today, F.lit(0.0))
    return _unused_hours_value(
        plan_hours, booked_hours + plan_hours * remaining_share, price
    )


def choose_method(n_closed_cycles: Column, min_closed_cycles: int) -> Column:
    """Return ``SEGMENT`` if the segment has enough closed cycles, otherwise ``LINEAR``."""
    return F.when(n_closed_cycles >= min_closed_cycles, SEGMENT).otherwise(LINEAR)


def select_estimate(method: Column, linear: Column, segment: Column) -> Column:
    """Return the estimate for the given ``method``."""
    return F.when(method == SEGMENT, segment).otherwise(linear)


def commission_revenue(booked_hours: Column, commission_per_hour: Column) -> Column:
    """Compute the commission earned on booked hours as an exact decimal."""
    return (booked_hours * commission_per_hour).cast(COMMISSION_TYPE)


def actual_breakage(
    plan_hours: Column, max_booked_hours: Column, price: Column
) -> Column:
    """Compute the value of the hours never booked, which is negative for an overbooked cycle."""
    return ((plan_hours - max_booked_hours) * price).cast(BREAKAGE_TYPE)


def resolve_breakage(is_closed: Column, actual: Column, estimate: Column) -> Column:
    """Return the actual breakage if the cycle has closed, otherwise the estimate."""
    return F.when(is_closed, actual).otherwise(estimate)
