"""Tests for job outputs after successful, failed, interrupted and repeated runs."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from lapsebook import Models, Settings
from lapsebook.jobs import trials
from lapsebook.jobs.archive import PositionArchive
from lapsebook.jobs.running_curves import RunningCurves
from lapsebook.plans import layers
from lapsebook.settings import DEFAULTS
from lapsebook.sources.schemas import SOURCES
from lapsebook.sources.stored import StoredTable
from tests.samples import EXAMPLE_TABLES
from tests.support import collect_multiset, run_definition, write_tables

PUBLISHED_MODELS = [name for name, model in layers.STORED_MODELS.items() if model.layer]


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the job's process."""


def write_example_with_extra_rows(data_dir: Path, **extra_rows: list[tuple]) -> str:
    tables = {
        name: rows + extra_rows.get(name, []) for name, rows in EXAMPLE_TABLES.items()
    }
    return write_tables(data_dir, tables)


def crash_before_publish(monkeypatch: pytest.MonkeyPatch, model_name: str) -> None:
    """Simulate a crash after a model's files are written but before they are committed."""
    original_commit = StoredTable.commit

    def commit_or_crash(table, *args, **kwargs):
        if Path(table._path).name in (model_name, f"{model_name}_patch"):
            raise SimulatedCrash
        original_commit(table, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "commit", commit_or_crash)


def test_current_models_are_published_to_the_catalog_by_layer(spark, worked):
    catalog_entries = trials.publish_layers(spark, worked).collect()
    assert len(catalog_entries) == 8
    assert len({(row.layer, row.namespace_name) for row in catalog_entries}) == 3
    assert len({row.namespace_name for row in catalog_entries}) == 3
    for row in catalog_entries:
        expected = run_definition(worked, row.model)
        assert (row.column_names, row.row_count) == (
            list(expected.columns),
            len(expected),
        )
        assert row.kind == ("view" if row.layer == "staging" else "table")


def test_as_of_date_defaults_to_run_start_date(spark, worked):
    start_date = DEFAULTS.on_today(spark).as_of
    result = trials.production_refresh(spark, worked).collect()
    (as_of,) = {row.as_of_date for row in result}
    assert start_date <= as_of <= DEFAULTS.on_today(spark).as_of
    expected = run_definition(worked, "current_breakage", as_of=str(as_of))
    assert {row.payment_id: row.breakage_usd for row in result} == pytest.approx(
        dict(zip(expected.payment_id, expected.breakage_usd))
    )


def test_failed_check_skips_only_downstream_models(spark, tmp_path):
    invalid_rows = [EXAMPLE_TABLES["raw_students"][0], (None,) * 6]
    statuses_df = trials.gated_build(
        spark, write_example_with_extra_rows(tmp_path, raw_students=invalid_rows)
    )
    assert set(collect_multiset(statuses_df)) == {
        ("raw_students", "failed", 5, 2),
        ("raw_payments", "passed", 6, 0),
        ("raw_lessons", "passed", 11, 0),
        ("stg_students", "skipped", None, None),
        ("stg_payments", "passed", 6, 0),
        ("stg_lessons", "passed", 11, 0),
        (layers.PAYMENT_CYCLES, "passed", 6, 0),
        (layers.LESSON_CYCLES, "passed", 11, 0),
        (layers.DAILY_PROGRESS, "passed", 114, 0),
        (layers.BURN_CURVES, "passed", 87, 0),
        (layers.MART, "skipped", None, None),
    }


def test_backfill_reprocesses_only_incomplete_or_rerun_partitions(
    spark, worked, tmp_path
):
    february = date(2026, 2, 28)
    march = date(2026, 3, 31)
    april = date(2026, 4, 17)
    archive = PositionArchive(Models.load(spark, worked), str(tmp_path))
    assert archive.backfill([march, february]) == [february, march]
    spark.range(1).write.parquet(str(tmp_path / f"as_of_date={april}"))
    assert {row.as_of_date for row in archive.read().collect()} == {february, march}

    february_files = sorted((tmp_path / f"as_of_date={february}").iterdir())
    assert archive.backfill([february, march, april]) == [april]
    assert archive.backfill([march], rerun=True) == [march]
    assert sorted((tmp_path / f"as_of_date={february}").iterdir()) == february_files
    assert collect_multiset(archive.read().select("as_of_date")) == {
        (february,): 1,
        (march,): 4,
        (april,): 5,
    }


def test_failed_rerun_preserves_archived_partition(
    spark, worked, tmp_path, monkeypatch
):
    archive = PositionArchive(Models.load(spark, worked), str(tmp_path))
    archive.backfill([DEFAULTS.as_of])
    original_rows = collect_multiset(archive.read())
    failing_df = archive.read().filter("raise_error('made to fail') IS NULL")
    monkeypatch.setattr("lapsebook.jobs.archive.positions_on", lambda *_: failing_df)
    with pytest.raises(Exception, match="made to fail"):
        archive.backfill([DEFAULTS.as_of], rerun=True)
    assert collect_multiset(archive.read()) == original_rows != {}


def test_advancing_running_curves_is_idempotent(spark, worked, tmp_path):
    curves = RunningCurves(spark, str(tmp_path))
    curves.advance(Models.load(spark, worked))
    first_run_rows = collect_multiset(curves.history())
    curves.advance(Models.load(spark, worked))
    assert collect_multiset(curves.history()) == first_run_rows
    assert (len(first_run_rows), curves.covered_until) == (87, DEFAULTS.as_of)
    with pytest.raises(ValueError, match="cycle length"):
        curves.advance(Models.load(spark, worked, Settings(cycle_days=30)))
