"""Tests for the end-to-end pipeline, and for every query on empty or all-null tables."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lapsebook.llm import queries
from lapsebook.llm.batches import iter_slices
from lapsebook.session import run_concurrently
from lapsebook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    add_clashing_columns,
)
from tests.llm.test_packing import validate_and_count_sequences, reference_pieces

QUERIES = [
    queries.near_duplicate_components,
    queries.exact_duplicate_groups,
    queries.token_round_trip,
    queries.page_texts,
    queries.document_languages,
    queries.packed_sequences,
    queries.deduplicated_passages,
    queries.document_shards,
    queries.archive_round_trip,
    queries.document_quality,
]


def test_each_stage_processes_previous_stage_output(spark, medium):
    long_text = generate_text(20, 4000)
    passage = generate_text(21, 70, per_line=70)
    texts = {
        20: long_text,
        21: long_text.replace(" ", "  "),
        22: long_text + " More.",
        23: f"{generate_text(23, 90)}\n{passage}",
        24: f"{passage}\n{generate_text(24, 90)}",
        25: passage,
        26: " | ".join(generate_text(26, 90).split()),
        27: "Too short.",
    }
    docs_df = make_documents_df(spark, [*texts.items(), *EDGE_CASE_ROWS]).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df = add_clashing_columns(
        docs_df.selectExpr("*", "string(NULL) AS lang"), "kept", "length", "ids"
    )
    input_dtypes = docs_df.dtypes
    dropped_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = Counter(row.doc_id for row in docs_df.collect())
        docs_df = materialize(stage(spark, docs_df, medium), name)
        dropped_by_stage.append(
            input_ids - Counter(row.doc_id for row in docs_df.collect())
        )
        assert docs_df.dtypes == input_dtypes
    assert dropped_by_stage == [
        {26: 1, 27: 1, None: 2, -(2**63): 1},
        {21: 1, None: 1, 8: 1, 2**63 - 1: 1},
        {22: 1},
        {25: 1},
    ]

    remaining_rows = docs_df.collect()
    expected = [
        (20, long_text),
        (23, texts[23]),
        (24, generate_text(24, 90)),
        *EDGE_CASE_ROWS[3:6],
    ]
    assert Counter(row[:3] for row in remaining_rows) == Counter(
        (i, t, len(t)) for i, t in expected
    )
    packed_rows = corpus_pipeline.pack_sequences(spark, docs_df, medium).collect()
    assert Counter((*row[:4], row.ids) for row in packed_rows) == Counter(
        reference_pieces(expected, 1024)
    )
    assert validate_and_count_sequences(packed_rows, 1024) < len(packed_rows)


@pytest.mark.parametrize("n_rows", [0, 2])
def test_queries_handle_empty_and_all_null_tables(spark, small, tmp_path, n_rows):
    for table in ("documents", "pages", "labels"):
        schema = pq.read_schema(f"{small}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{}] * n_rows, schema), tmp_path / f"{table}.parquet"
        )

    def count_rows(query) -> int:
        return len(query(spark, str(tmp_path)).collect())

    row_counts = run_concurrently(spark, count_rows, [*QUERIES, corpus_pipeline.run])
    assert row_counts == [n_rows] * len(QUERIES) + [0]


@pytest.fixture(scope="module")
def reordered(medium, tmp_path_factory) -> str:
    """Copy the medium dataset with its rows reordered and split across several files."""
    data_dir = tmp_path_factory.mktemp("reordered")
    for table in ("documents", "pages", "labels"):
        rows = pq.read_table(f"{medium}/{table}.parquet")
        order = np.random.default_rng(0).permutation(len(rows))
        (data_dir / f"{table}.parquet").mkdir()
        for part in range(5):
            pq.write_table(
                rows.take(order[part::5]), data_dir / f"{table}.parquet/{part}.parquet"
            )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_results_are_independent_of_row_order_and_file_layout(
    spark, medium, reordered, query
):
    def collect_results(data_dir: str) -> Counter:
        df = query(spark, data_dir)
        if query is queries.packed_sequences:
            # A full-length chunk forms its own sequence, whose negative ID is arbitrary.
            df = df.withColumn("sequence_id", F.expr("greatest(sequence_id, -1)"))
        return Counter(map(repr, df.collect()))

    expected, actual = run_concurrently(spark, collect_results, [medium, reordered])
    assert expected.total() == actual.total() > 0
    assert (expected - actual).total() == 0


def test_slices_cover_all_rows_and_limit_batch_size():
    texts = pa.array(["aaaa", "", "bbbb", "c" * 50, "dd", None, "e"])
    assert [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 8)] == [
        ["aaaa", "", "bbbb"],
        ["c" * 50],
        ["dd", None, "e"],
    ]
