"""Tests for balanced label propagation: shard balance, move quotas and edge cuts."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lapsebook.llm.queries import document_shards
from lapsebook.llm.sharding import (
    assign_shards,
    build_group_edges,
    compute_move_quotas,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    read_table_rows,
    add_clashing_columns,
)


def assert_shards_balanced_and_contiguous(rows, n_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def make_edges_df(spark, edges):
    return make_df(spark, edges, a=pa.int64(), b=pa.int64())


def test_query_assigns_duplicate_texts_to_same_shard(spark, medium):
    texts = dict(read_table_rows(medium, "documents", "doc_id", "text"))
    assignments = document_shards(spark, medium).collect()
    assert_shards_balanced_and_contiguous(assignments, 40)
    expected = (
        (i, len(t.encode()) + 16, zlib.crc32(t.encode()), "rows")
        for i, t in texts.items()
    )
    assert Counter(row[:4] for row in assignments) == Counter(expected)
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )


def test_oversized_group_fills_one_shard_without_splitting_other_groups(spark):
    members_df = spark.range(300).selectExpr(
        "id AS doc_id", "if(id < 100, 0, if(id < 220, id div 3, id)) AS g"
    )
    assignments = assign_shards(
        members_df, build_group_edges(members_df, "g"), shards=7
    ).collect()
    assert_shards_balanced_and_contiguous(assignments, 7)
    shard_counts_by_group = defaultdict(Counter)
    for row in assignments:
        shard_counts_by_group[row.g][row.shard] += 1
    assert max(shard_counts_by_group.pop(0).values()) >= 25
    assert all(
        len(shard_counts) == 1 for shard_counts in shard_counts_by_group.values()
    )


def test_swaps_between_full_shards_reduce_edge_cut(spark):
    rng = random.Random(0)
    pairs = combinations(range(160), 2)
    edges = [
        (a, b) for a, b in pairs if rng.random() < (0.5 if a // 8 == b // 8 else 0.001)
    ]
    docs_df = spark.range(160).toDF("doc_id")

    def count_cut_edges(n_passes: int) -> int:
        assignments = assign_shards(
            docs_df, make_edges_df(spark, edges), shards=2, max_passes=n_passes
        ).collect()
        assert_shards_balanced_and_contiguous(assignments, 2)
        shard_by_id = {row.doc_id: row.shard for row in assignments}
        return sum(shard_by_id[a] != shard_by_id[b] for a, b in edges)

    assert count_cut_edges(3) < 0.5 * count_cut_edges(0)


def test_quotas_use_free_capacity_without_exceeding_it():
    rng = np.random.default_rng(0)
    for scale in (3, 100, 10**11):
        demand = rng.integers(scale, size=(6, 6))
        free_capacity = rng.integers(scale, size=6)
        quotas = compute_move_quotas(demand, free_capacity)
        swaps = np.minimum(demand, demand.T)
        assert (swaps <= quotas).all() and (quotas <= demand).all()
        assert (
            (quotas - swaps).sum(0)
            == np.minimum(free_capacity, (demand - swaps).sum(0))
        ).all()


def test_edge_case_inputs_are_sharded_and_written_in_slot_order(spark, tmp_path):
    docs_df = add_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "shard", "slot"
    )
    edges = [(7, 8), (8, 7), (7, 8), (7, 7), (None, 8), (7, 12345)]
    write_shards(
        assign_shards(docs_df, make_edges_df(spark, edges), shards=2),
        f"{tmp_path}/shards",
    )
    actual = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert_shards_balanced_and_contiguous(actual, 2)
    written_rows = Counter((r.doc_id, r.text, r.node) for r in actual)
    assert written_rows == Counter((*r, "node") for r in EDGE_CASE_ROWS)
    assert pq.read_table(f"{tmp_path}/shards/shard=0")["slot"].to_pylist() == [
        0,
        1,
        2,
        3,
        4,
    ]
