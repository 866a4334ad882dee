"""Tests for resuming an interrupted multi-stage pipeline."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapsebook.llm.stages import publish_stages


def keep_even(spark, docs, data):
    return docs.filter("doc_id % 2 = 0")


def keep_positive(spark, docs, data):
    return docs.filter("doc_id > 0")


def stop(spark, docs, data):
    raise InterruptedError


STAGES = [("even", keep_even), ("positive", keep_positive)]


def write_ids(data_dir, table: str, n_rows: int) -> None:
    rows = pa.table(
        {"doc_id": pa.array(range(n_rows), pa.int64()), "odd name.1": ["x"] * n_rows}
    )
    pq.write_table(rows, data_dir / f"{table}.parquet")


@pytest.fixture
def restart(spark, tmp_path):
    """Interrupt a run in its second stage and return a callable that reruns the pipeline."""
    paths = str(tmp_path), f"{tmp_path}/out"
    write_ids(tmp_path, "documents", 10)
    with pytest.raises(InterruptedError):
        publish_stages(spark, [STAGES[0], ("positive", stop)], *paths)
    return lambda: publish_stages(spark, STAGES, *paths).collect()


def test_interrupted_run_resumes_and_completed_run_is_recomputed(spark, restart):
    resumed = restart()
    assert [row[:4] for row in resumed] == [
        ("even", 10, 5, True),
        ("positive", 5, 4, False),
    ]
    actual_df = spark.read.parquet(resumed[-1].location)
    assert sorted(actual_df.collect()) == [(doc_id, "x") for doc_id in (2, 4, 6, 8)]
    assert [row.reused for row in restart()] == [False, False]


@pytest.mark.parametrize(("table", "left"), [("documents", 5), ("labels", 4)])
def test_source_change_invalidates_all_stage_outputs(tmp_path, restart, table, left):
    write_ids(tmp_path, table, 12)
    assert [(row.rows_out, row.reused) for row in restart()] == [
        (left + 1, False),
        (left, False),
    ]
