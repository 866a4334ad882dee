"""Skew-tolerant ranks, running totals and lag/lead values within groups.

A window function processes each group in a single task, which becomes a straggler when one
account has a large share of the rows. Here, small groups use a regular window, while large groups
are range-partitioned and aggregated in parallel. Each range's results are then combined with the
aggregate of the preceding ranges.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapsebook.frames import null_safe_join
from lapsebook.operators.skew import large_groups, repartition_by_keys
from lapsebook.sources.scratch import materialize

LARGE_GROUP_CONF_KEY = "spark.lapsebook.largeGroupRows"
LARGE_GROUP_ROWS = 100_000


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Sequence[Column]], Column]


def total(value: Column) -> MergeableAggregate:
    """Return a sum aggregate that defaults to 0 when there are no values."""
    return MergeableAggregate(
        value,
        F.sum,
        lambda parts: reduce(operator.add, (F.coalesce(p, F.lit(0)) for p in parts)),
    )


def row_count() -> MergeableAggregate:
    return total(F.lit(1))


def max_aggregate(value: Column) -> MergeableAggregate:
    """Return a max aggregate.

    Over preceding rows, this acts like ``lag`` for a struct that starts with the sort key.
    """
    return MergeableAggregate(value, F.max, lambda parts: reduce(F.greatest, parts))


def min_aggregate(value: Column) -> MergeableAggregate:
    """Return a min aggregate.

    Over following rows, this acts like ``lead`` for a struct that starts with the sort key.
    """
    return MergeableAggregate(value, F.min, lambda parts: reduce(F.least, parts))


def _preceding_rows_window(
    group: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _scan_with_window(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    folds: Mapping[str, MergeableAggregate],
) -> DataFrame:
    window = _preceding_rows_window(group, order)
    return df.withColumns(
        {
            name: f.combine([f.aggregate(f.value).over(window)])
            for name, f in folds.items()
        }
    )


def scan_with_range_partitions(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    folds: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Aggregate over each row's preceding rows, range-partitioning groups across tasks.

    An empty ``group`` aggregates over the whole DataFrame, for example to compute a global rank.
    """
    # Range bounds are resampled on every evaluation, so materialize to keep partition IDs stable.
    partitioned = materialize(
        df.repartitionByRange(*group, *order).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    )
    range_keys = [*group, "_range"]
    preceding_ranges = _preceding_rows_window(group, ["_range"])
    prefix_aggregates = (
        partitioned.groupBy(*range_keys)
        .agg(*(f.aggregate(f.value).alias(name) for name, f in folds.items()))
        .select(
            *range_keys,
            F.count("*").over(preceding_ranges).alias("_earlier_ranges"),
            F.struct(
                *(
                    f.aggregate(F.col(n)).over(preceding_ranges).alias(n)
                    for n, f in folds.items()
                )
            ).alias("_carried"),
        )
        # Only a range's first group can span earlier ranges, leaving at most one row per partition.
        .filter("_earlier_ranges > 0")
        .drop("_earlier_ranges")
    )
    window = _preceding_rows_window(range_keys, order)
    return (
        null_safe_join(partitioned, F.broadcast(prefix_aggregates), range_keys, "left")
        .withColumns(
            {
                name: f.combine(
                    [F.col("_carried")[name], f.aggregate(f.value).over(window)]
                )
                for name, f in folds.items()
            }
        )
        .drop("_range", "_carried")
    )


class OrderedGroups:
    """Compute aggregates over the preceding or following rows in each row's group.

    The constructor runs one job over the grouping columns of ``sized_by`` to detect large groups.
    Any DataFrame that is cheap to compute and has similar group sizes works. Null keys form a
    regular group. With ``bounded``, its rows are also counted so the task count scales with them.
    """

    def __init__(self, sized_by: DataFrame, *group: str, bounded: bool = False) -> None:
        threshold = int(
            sized_by.sparkSession.conf.get(LARGE_GROUP_CONF_KEY, str(LARGE_GROUP_ROWS))
        )
        self._group = group
        self._large = large_groups(sized_by, group, threshold)
        self._n_rows = sized_by.count() if bounded else None

    def merge_ties(
        self, df: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``merge`` only to large groups, where tied sort keys could skew a range partition.

        Small groups need no merging as long as the aggregates do not depend on the order of ties.
        """
        if self._large is None:
            return df
        small, large = self._split(df)
        return small.unionByName(merge(large))

    def over_earlier(
        self, df: DataFrame, order: Sequence[str], **folds: MergeableAggregate
    ) -> DataFrame:
        """Add a column for each aggregate in ``folds``, computed over the preceding rows.

        ``order`` lists SQL expressions that uniquely order a group's rows (ascending, nulls first).
        """
        return self._fold(df, [F.expr(key).asc() for key in order], folds)

    def over_later(
        self, df: DataFrame, order: Sequence[str], **folds: MergeableAggregate
    ) -> DataFrame:
        """Add a column for each aggregate in ``folds``, computed over the following rows."""
        return self._fold(df, [F.expr(key).desc() for key in order], folds)

    def _fold(
        self,
        df: DataFrame,
        order: Sequence[Column],
        folds: Mapping[str, MergeableAggregate],
    ) -> DataFrame:
        if self._large is None:
            return _scan_with_window(self._spread(df), self._group, order, folds)
        small, large = self._split(df)
        return _scan_with_window(
            self._spread(small), self._group, order, folds
        ).unionByName(scan_with_range_partitions(large, self._group, order, folds))

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        small = null_safe_join(df, self._large, self._group, "left_anti")
        return small, null_safe_join(df, self._large, self._group, "left_semi")

    def _spread(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._n_rows is None
            else repartition_by_keys(df, self._n_rows, *self._group)
        )
