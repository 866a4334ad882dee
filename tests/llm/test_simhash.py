"""Tests for SimHash fingerprints, similar pairs and components against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
import xxhash

from lapsebook.llm import components, simhash
from lapsebook.llm.components import connected_components
from lapsebook.llm.queries import near_duplicate_components
from lapsebook.llm.simhash import (
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicates,
)
from lapsebook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_text,
    read_table_rows,
    add_clashing_columns,
)
from tests.support import collect_multiset, session_conf


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def min_reachable_nodes(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_components(rows) -> dict:
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return {
        i: (fingerprints[i], component_id)
        for i, component_id in min_reachable_nodes(fingerprints, edges).items()
    }


def test_query_matches_brute_force_reference(spark, small):
    expected = reference_components(
        read_table_rows(small, "documents", "doc_id", "text")
    )
    actual_df = near_duplicate_components(spark, small).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert collect_multiset(actual_df) == Counter(
        (i, f"{bits:016x}", c) for i, (bits, c) in expected.items()
    )


def test_edge_case_texts_and_many_near_duplicates_match_reference(spark):
    words = generate_text(5, 600).split()
    variants = [
        " ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(0, 600, 6)
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *variants, *variants[:1] * 50]))
    actual = find_near_duplicates(make_documents_df(spark, rows)).collect()
    actual_by_id = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in actual}
    assert actual_by_id == reference_components(rows)
    assert (
        len({r.fingerprint for r in actual})
        > len({r.component_id for r in actual}) + 10
    )


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(0, 2), (1, 2), (2, 2), (2, 8), (3, 4)]
)
def test_grid_join_finds_all_pairs_within_hamming_distance(
    spark, distance, segment_bits
):
    rng = random.Random(distance)
    fingerprints = set()
    for centre in (0, 2**64 - 1, 0x5555555555555555, rng.getrandbits(64)):
        for _ in range(60):
            flipped_bits = rng.sample([*range(9), 31, 32, 62, 63], rng.randint(0, 4))
            fingerprints.add(
                ((centre ^ sum(1 << bit for bit in flipped_bits)) + 2**63) % 2**64
                - 2**63
            )
    pairs = combinations(sorted(fingerprints), 2)
    expected = Counter(
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    )
    input_df = make_df(
        spark,
        [(value,) for value in [*fingerprints, *fingerprints, None]],
        fingerprint=pa.int64(),
    )
    assert (
        collect_multiset(find_similar_pairs(input_df, distance, segment_bits))
        == expected
    )
    assert (
        collect_multiset(
            find_similar_pairs(input_df, distance, segment_bits, crowded_cell=1)
        )
        == expected
    )


def test_skewed_cell_avoids_all_pairs_comparison(spark):
    # Each of 17 segments holds 01 or 10: one cell with 131,072 fingerprints, or 8.6 billion pairs.
    n_segments = 17
    fingerprint_expr = " | ".join(
        f"shiftleft(1L + getbit(id, {s}), {2 * s})" for s in range(n_segments)
    )
    skewed_df = spark.range(1 << n_segments).selectExpr(
        f"{fingerprint_expr} AS fingerprint"
    )
    pair_stats_df = find_similar_pairs(skewed_df).selectExpr(
        "count(*)", "max(bit_count(a ^ b))"
    )
    assert tuple(pair_stats_df.first()) == (n_segments << n_segments - 1, 2)


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = [
        *pairwise(range(200)),
        *((1000, leaf) for leaf in range(500, 600)),
        (-1, -1),
    ]
    members = {}
    edges_df = make_df(spark, edges, a=pa.int64(), b=pa.int64())
    for node, label in connected_components(edges_df).collect():
        members.setdefault(label, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        [-1],
        [*range(200)],
        [*range(500, 600), 1000],
    ]


def test_keeps_one_row_per_component_with_edge_case_ids_and_columns(spark):
    docs_df = add_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "fingerprint", "kept"
    )
    expected_df = add_clashing_columns(
        make_documents_df(spark, [EDGE_CASE_ROWS[i] for i in (3, 4, 5, 7)]),
        "fingerprint",
        "kept",
    )
    assert collect_multiset(drop_near_duplicates(docs_df)) == collect_multiset(
        expected_df
    )


@pytest.mark.parametrize("crowded_cell", [1, 200])
def test_cell_joins_use_sort_merge_even_for_small_inputs(spark, capsys, crowded_cell):
    input_df = spark.range(500).selectExpr("id AS fingerprint")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        find_similar_pairs(input_df, crowded_cell=crowded_cell).explain()
    cell_joins = [
        line for line in capsys.readouterr().out.splitlines() if "Join [cell#" in line
    ]
    assert cell_joins
    assert all("SortMergeJoin" in line for line in cell_joins)


def test_no_step_broadcasts_documents_edges_or_labels(spark, capsys, monkeypatch):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    for module in (components, simhash):
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
    chain_df = make_df(spark, list(pairwise(range(12))), a=pa.int64(), b=pa.int64())
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        find_near_duplicates(make_documents_df(spark, EDGE_CASE_ROWS)).explain()
        connected_components(chain_df).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans
    assert "BroadcastExchange" not in plans
