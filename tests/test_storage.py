"""Test stored tables, scratch space and CSV loading. Malformed lines are synthetic test data."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest

from lapsebook.sources import stored
from lapsebook.sources.adhoc import answer, infer_csv_sources
from lapsebook.sources.csv_files import RawTables
from lapsebook.sources.files import HadoopFileSystem
from lapsebook.sources.patched import PatchedTable
from lapsebook.sources.schemas import LESSONS, SOURCES
from lapsebook.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)
from lapsebook.sources.stored import CommitLog, StoredTable
from tests.support import collect_multiset, session_conf


def make_days_df(spark, *date_strings):
    values = ", ".join(
        f"date({date_str!r})" if date_str else "date(NULL)" for date_str in date_strings
    )
    return spark.sql(f"SELECT explode(array({values})) AS day")


def collect_day_strings(df) -> list[str]:
    return sorted(str(row.day) for row in df.collect())


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3), run="first")
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('made to fail')) id")
        )
    assert (table.read().count(), table.notes) == (3, {"run": "first"})


def test_retained_versions_stay_readable_and_expired_versions_are_deleted(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path))
    versions = [table.replace(spark.range(1))]
    for _ in range(stored.KEPT_VERSIONS + 1):
        versions.append(table.replace(table.read().selectExpr("id + 1 AS id")))
    assert [df.first().id for df in versions[2:]] == list(range(2, len(versions)))
    assert len(list(tmp_path.glob("v*"))) == stored.KEPT_VERSIONS


def test_replaced_partitions_are_deleted_unless_written_by_another_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "KEPT_VERSIONS", 1)
    table = StoredTable(spark, str(tmp_path), by_month_of="day")
    table.replace(make_days_df(spark, "2026-01-05", "2026-02-05", "2026-03-05"))
    table.replace_months(make_days_df(spark, "2026-01-09"), {"2026-01-01"})
    assert len(list(tmp_path.glob("v1-*/*=2026*"))) == 2 and not table.unused_folders()

    monkeypatch.setattr(stored, "_WRITTEN", defaultdict(dict))
    table.replace_months(
        make_days_df(spark, "2026-02-09"), {"2026-01-01", "2026-02-01"}
    )
    orphaned_paths = [*tmp_path.glob("v1-*/*=2026-02-01"), *tmp_path.glob("v2-*")]
    assert (
        table.unused_folders() == [f"file:{path}" for path in orphaned_paths]
        and len(orphaned_paths) == 2
    )


def test_replace_months_overwrites_or_clears_only_target_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "day date", by_month_of="day")
    assert table.read().isEmpty()
    table.replace(make_days_df(spark, "2026-01-05", "2026-02-05", "2026-03-05", None))
    january_files = table.read({"2026-01-01"}).inputFiles()

    table.replace_months(
        make_days_df(spark, "2026-03-09"), {"2026-02-01", "2026-03-01"}
    )
    assert collect_day_strings(table.read()) == ["2026-01-05", "2026-03-09", "None"]
    assert table.read({"2026-01-01"}).inputFiles() == january_files


def test_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_FOLDERS_PER_MONTH", 3)
    table = StoredTable(spark, str(tmp_path), by_month_of="day")
    for day in (1, 2, 3):
        table.append(make_days_df(spark, f"2026-01-0{day}"), batch_id=day)
    assert collect_day_strings(table.read()) == [
        "2026-01-01",
        "2026-01-02",
        "2026-01-03",
    ]
    assert (len(table.read().inputFiles()), table.notes) == (1, {"batch_id": 3})


def test_reopened_commit_log_returns_latest_entry_at_any_length(spark, tmp_path):
    for number in range(12):
        CommitLog(spark, str(tmp_path)).record(number=number)
        assert CommitLog(spark, str(tmp_path)).latest() == {"number": number}


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    outer_folder = create_scratch_folder(spark, "outside")
    with scratch_scope():
        inner_folder = create_scratch_folder(spark, "inside")
    assert inner_folder.startswith(get_checkpoint_folder(spark))
    assert HadoopFileSystem(spark, outer_folder).exists(outer_folder)
    assert not HadoopFileSystem(spark, inner_folder).exists(inner_folder)


def test_checkpoint_dir_is_required_on_a_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=fake_context))


def write_export(folder: Path, lesson_lines: list[str]) -> str:
    folder.mkdir()
    for source in SOURCES:
        lines = [
            ",".join(source.raw_columns),
            *(lesson_lines if source is LESSONS else []),
        ]
        (folder / f"{source.name}.csv").write_text(
            "\r\n".join(lines), "utf-8-sig", newline=""
        )
    return str(folder)


def test_csv_load_overwrites_raw_tables_and_rejects(spark, tmp_path):
    raw = RawTables(spark, str(tmp_path / "raw"))
    raw.load(write_export(tmp_path / "old", ["9,9,old,9", "old junk"]))
    lines = [
        '1,"a,""b""", x ,',
        '2,,"","open, still',
        "3,4",
        "5,6,7,8,",
        "  ",
        "," * 30_000,
    ]
    raw.load(write_export(tmp_path / "new", lines))
    assert set(collect_multiset(raw.tables[LESSONS].read())) == {
        ("1", 'a,"b"', " x ", None),
        ("2", None, None, "open, still"),
    }
    rejected = {row.rejected_line for row in raw.rejects.read().collect()}
    assert rejected == {"3,4", "5,6,7,8,", "," * 30_000}


def test_each_csv_line_yields_exactly_one_row_across_input_splits(spark, tmp_path):
    header = ",".join(LESSONS.raw_columns)
    malformed = ["\t", "7,8,x,1\r9,9,y,2", "," * 1_100_000, '"' + 'a""' * 50_000]
    lines = [*(f"{n},7,t,1" for n in range(5000)), *malformed, header, "1,a\rb,\t,4"]
    raw = RawTables(spark, str(tmp_path / "raw"))
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "40k"}):
        raw.load(write_export(tmp_path / "csv", lines))
    expected = Counter(
        tuple(line.split(",")) for line in lines if line not in malformed
    )
    assert collect_multiset(raw.tables[LESSONS].read()) == expected
    assert sorted(row.rejected_line for row in raw.rejects.read().collect()) == sorted(
        malformed
    )


def test_patch_overrides_keys_until_compacted_into_base_table(spark, tmp_path):
    base_table = StoredTable(spark, f"{tmp_path}/t")
    table = PatchedTable(spark, f"{tmp_path}/t", "id")
    base_table.replace(
        spark.range(100).selectExpr("nullif(id, 0) AS id", "'old' AS value")
    )
    keys_df = spark.sql("SELECT explode(array(NULL, 1L, 2L)) AS id")
    for _ in range(2):
        table.replace_keys(
            keys_df, spark.sql("SELECT 2L AS id, 'new' AS value"), run="patch"
        )
    expected = Counter([(2, "new"), *((n, "old") for n in range(3, 100))])
    assert (
        collect_multiset(table.read())
        == collect_multiset(spark.sql(f"SELECT * FROM {table.as_sql()}"))
        == expected
    )
    assert (base_table.version, table.notes["run"]) == (1, "patch")

    table.replace_keys(spark.range(10, 100), table.read().limit(0), run="fold")
    assert (base_table.read().count(), table.is_patched, table.notes) == (
        8,
        False,
        {"run": "fold"},
    )


def test_sql_can_read_csv_files_with_inferred_types(spark, tmp_path):
    export_dir = write_export(
        tmp_path / "csv", ["1,7,2026-01-09 10:00:00,1.5", "2,7,2026-02-09,2"]
    )
    query = "SELECT sum(hours_booked), max(month(booking_ts)) FROM raw_lessons"
    assert tuple(answer(infer_csv_sources(spark, export_dir), query).first()) == (
        3.5,
        2,
    )
