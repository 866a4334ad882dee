"""Test that running aggregates per group are the same with and without range partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lapsebook.frames import create_literal_df
from lapsebook.operators.ordered import (
    OrderedGroups,
    scan_with_range_partitions,
    max_aggregate,
    min_aggregate,
    row_count,
    total,
)
from lapsebook.operators.skew import large_groups

_random_choice = random.Random(0).choice
ROWS = [
    {
        "g": _random_choice([None, 1, 1, _random_choice(range(2, 40))]),
        "place": n,
        "x": _random_choice([None, *range(-9, 9)]),
    }
    for n in range(300)
]


@pytest.fixture
def frame(spark):
    return create_literal_df(spark, ROWS, "g int, place int, x int").repartition(3)


def make_aggregates() -> dict:
    x = F.col("x")
    return {
        "n": row_count(),
        "added": total(x),
        "most": max_aggregate(x),
        "least": min_aggregate(x),
    }


def brute_force_aggregates(in_window) -> dict:
    expected = {}
    for row in ROWS:
        window_values = [other["x"] for other in ROWS if in_window(other, row)]
        non_null_values = [x for x in window_values if x is not None]
        extremes = (
            max(non_null_values, default=None),
            min(non_null_values, default=None),
        )
        expected[row["place"]] = (len(window_values), sum(non_null_values), *extremes)
    return expected


def collect_by_position(aggregated_df) -> dict:
    rows = aggregated_df.collect()
    assert len(rows) == len(ROWS)
    return {row.place: (row.n, row.added, row.most, row.least) for row in rows}


@pytest.mark.parametrize("split", [False, True])
def test_aggregates_over_preceding_and_following_rows(frame, request, split):
    if split:
        request.getfixturevalue("low_limits")
    groups = OrderedGroups(frame, "g")
    assert collect_by_position(
        groups.over_earlier(frame, ["place"], **make_aggregates())
    ) == brute_force_aggregates(
        lambda other, row: other["g"] == row["g"] and other["place"] < row["place"]
    )
    assert collect_by_position(
        groups.over_later(frame, ["place"], **make_aggregates())
    ) == brute_force_aggregates(
        lambda other, row: other["g"] == row["g"] and other["place"] > row["place"]
    )


def test_scan_without_group_keys_spans_entire_dataframe(frame, low_limits):
    aggregated_df = scan_with_range_partitions(
        frame, [], [F.asc("place")], make_aggregates()
    )
    assert collect_by_position(aggregated_df) == brute_force_aggregates(
        lambda other, row: other["place"] < row["place"]
    )


def test_large_groups_include_the_null_group(frame):
    assert {row.g for row in large_groups(frame, ["g"], 15).collect()} == {None, 1}
    assert large_groups(frame, ["g"], 1000) is None


def test_large_group_detection_reads_each_row_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(100).selectExpr("id % 2 AS g").mapInArrow(count_rows, "g long")
    assert large_groups(df, ["g"], 10).count() == 2
    assert rows_read.value == 100
