"""Tests for the CLI, run in the test suite's Spark session."""

from __future__ import annotations

from datetime import date

import pytest

from lapsebook import Settings
from lapsebook.cli import main
from lapsebook.queries import QUERIES
from lapsebook.sources.stored import StoredTable
from lapsebook.streaming.matching import SettleCycles
from tests.samples import EXAMPLE_TABLES
from tests.support import assert_matches_definition, write_rows
from tests.test_storage import write_export


def test_list_prints_every_query_with_its_description(capsys):
    assert main(["list"]) == 0
    output = capsys.readouterr().out
    assert all(f"  {name}: " in output for name in QUERIES)


def test_refresh_with_duplicate_keys_publishes_but_exits_nonzero(
    spark, worked, tmp_path
):
    write_rows(
        tmp_path / "twice.parquet", "raw_lessons", EXAMPLE_TABLES["raw_lessons"] * 2
    )
    duplicated_df = spark.read.parquet(f"{tmp_path}/twice.parquet").selectExpr(
        "*", "1 AS extra"
    )
    duplicated_df.write.saveAsTable("doubled_lessons")

    source_args = ["--data", worked, "--source", "raw_lessons=doubled_lessons"]
    target_args = [
        "--warehouse",
        f"{tmp_path}/warehouse",
        "--namespace",
        "marts=finance",
    ]
    assert main(["refresh", "--as-of", "2026-04-17", *source_args, *target_args]) == 1
    assert spark.table("finance.mart_breakage_daily").count() == 114
    assert spark.table("staging.stg_lessons").count() == 22


def test_sql_prints_query_result(spark, worked, capsys):
    assert (
        main(["sql", "SELECT max(payment_id) FROM raw_payments", "--data", worked]) == 0
    )
    assert "401" in capsys.readouterr().out


def test_command_requires_a_data_location(spark):
    with pytest.raises(SystemExit, match="--data"):
        main(["sql", "SELECT 1"])


def test_gated_build_can_be_checked_and_updated_incrementally(spark, worked, tmp_path):
    location_args = ["--data", worked, "--warehouse", str(tmp_path)]
    assert main(["build", *location_args, "--as-of", "2026-04-01"]) == 0
    assert main(["check", *location_args]) == 0
    assert (
        main(["incremental", *location_args, "--as-of", "2026-04-01", "--start"]) == 0
    )
    assert main(["incremental", *location_args, "--as-of", "2026-04-17"]) == 0
    mart_name = "mart_breakage_daily"
    assert_matches_definition(spark.table(f"marts.{mart_name}"), worked, mart_name)


@pytest.mark.parametrize(
    ("command", "table", "n_rows"),
    [
        (["archive", "2026-03-31"], "as_of_date=2026-03-31", 4),
        (["curves"], "", 3),
        (["refunds"], "refund_adjusted_breakage", 5),
        (["journal"], "", 16),
    ],
)
def test_job_writes_its_output_table(
    spark, worked, tmp_path, capsys, command, table, n_rows
):
    options = ["--data", worked, "--as-of", "2026-04-17", "--folder", str(tmp_path)]
    assert main([*command, *options]) == 0
    assert StoredTable(spark, str(tmp_path / table)).read().count() == n_rows
    capsys.readouterr()
    assert main(["unused", str(tmp_path / table)]) == 0 and not capsys.readouterr().out


def test_load_prints_raw_table_locations(spark, tmp_path, capsys):
    export_dir = write_export(tmp_path / "csv", ["1,7,2026-01-09,1"])
    assert main(["load", "--csv", export_dir, "--folder", f"{tmp_path}/raw"]) == 0
    locations = dict(line.split("=") for line in capsys.readouterr().out.splitlines())
    assert spark.read.parquet(locations["raw_lessons"]).count() == 1


@pytest.fixture
def calendar(monkeypatch) -> list[date]:
    """Mock today's date for commands without --as-of. Remove the first date to advance it."""
    dates = [date(2026, 4, 16), date(2026, 4, 17)]
    monkeypatch.setattr(Settings, "on_today", lambda settings, _: settings.on(dates[0]))
    return dates
