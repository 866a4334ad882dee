"""Test streaming jobs with late-arriving data and mid-batch failures."""

from __future__ import annotations

import uuid
from datetime import date, datetime
from pathlib import Path

import pytest

from lapsebook import Settings
from lapsebook.sources.stored import StoredTable
from lapsebook.streaming.ingest import DailyBookings, StageLessons, UpsertStudents
from lapsebook.streaming.matching import AssignLessons, SettleCycles
from tests.support import collect_multiset, write_rows


def write_to_inbox(inbox: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        write_rows(inbox / name / f"{uuid.uuid4().hex}.parquet", name, rows)
    return str(inbox)


def crash_after_commits(monkeypatch: pytest.MonkeyPatch, max_commits: int) -> None:
    original_commit, commits = StoredTable.commit, []

    def commit_and_maybe_crash(*args, **metadata):
        original_commit(*args, **metadata)
        commits.append(metadata)
        if len(commits) >= max_commits:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(StoredTable, "commit", commit_and_maybe_crash)


def test_unparseable_bookings_go_to_rejects_table(spark, tmp_path):
    # Synthetic rows: the second is a reformatted duplicate of the first; the third is malformed.
    valid = (1, 7, "2026-01-09", "1")
    duplicate = (1, 7, " 2026-01-09", "1.0")
    malformed = (2, 7, "n/a", "1")
    job = StageLessons(spark, str(tmp_path / "job"))
    write_to_inbox(tmp_path / "in", raw_lessons=[valid])
    job.catch_up(
        write_to_inbox(tmp_path / "in", raw_lessons=[duplicate, malformed]), max_files=1
    )
    assert collect_multiset(job.result()) == {(1, 7, datetime(2026, 1, 9), 1): 1}
    assert collect_multiset(job.rejects.read()) == {malformed: 1}


def test_resuming_with_different_cycle_length_raises(spark, tmp_path):
    AssignLessons(spark, str(tmp_path))
    with pytest.raises(ValueError, match="was started with"):
        AssignLessons(spark, str(tmp_path), Settings(cycle_days=30))
