"""Tests comparing each query that has a SQL definition with that definition's DuckDB result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from lapsebook import Settings
from lapsebook.queries import QUERIES
from tests.definitions import definition_names
from tests.support import assert_matches_definition

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in definition_names()]


class TestOnAwkwardRows:
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(spark, awkward, request):
        """Run the selected comparisons concurrently, since each mostly waits on Spark."""

        def compare(name: str) -> None:
            assert_matches_definition(QUERIES[name](spark, awkward), awkward, name)

        selected_tests = (
            item for item in request.session.items if item.cls is request.cls
        )
        query_names = [item.callspec.params["name"] for item in selected_tests]
        with ThreadPoolExecutor(5) as pool:
            yield {name: pool.submit(compare, name) for name in query_names}
            pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
    def test_query(self, comparisons, name):
        comparisons[name].result()


@pytest.mark.parametrize(
    "name", ["mart_breakage_daily", "load_seed_csv", "csv_to_mart"]
)
def test_query_on_small_dataset(spark, small, name):
    result_df = QUERIES[name](spark, small)
    assert not result_df.isEmpty()
    assert_matches_definition(result_df, small, name)


@pytest.mark.parametrize(
    "name",
    [
        "int_cycle_daily_progress",
        "check_no_overbooking",
        "quality_report",
        "previous_cycle_end",
        "renewal_by_usage",
        "reanchored_cycles",
        "cycle_length_sweep",
        "student_history",
        "feed_freshness",
        "breakage_concentration",
    ],
)
def test_query_on_skew_handling_code_paths(spark, awkward, low_limits, name):
    assert_matches_definition(QUERIES[name](spark, awkward), awkward, name)


@pytest.mark.parametrize(
    "name", ["mart_breakage_daily", "closing_forecast", "min_history_sweep"]
)
def test_query_on_empty_tables(spark, empty, name):
    assert_matches_definition(QUERIES[name](spark, empty), empty, name)


@pytest.mark.parametrize(
    ("name", "cycle_days"),
    [("mart_breakage_daily", 1), ("monthly_revenue", 75), ("as_reported_history", 7)],
)
def test_query_with_non_default_settings(spark, awkward, name, cycle_days):
    result_df = QUERIES[name](spark, awkward, Settings(date(2026, 2, 28), cycle_days))
    assert_matches_definition(
        result_df, awkward, name, as_of="2026-02-28", cycle_days=str(cycle_days)
    )
