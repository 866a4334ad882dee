"""Tests for content-defined chunking, and passage deduplication against a sliding-window reference."""

from __future__ import annotations

import random
import textwrap

import numpy as np
import pyarrow as pa

from lapsebook.llm import substring_dedup
from lapsebook.llm.batches import Words
from lapsebook.llm.queries import deduplicated_passages
from lapsebook.llm.substring_dedup import (
    GEAR_SHIFT,
    ChunkingConfig,
    drop_repeated_passages,
    gear_hashes,
    find_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
    add_clashing_columns,
    split_words,
)
from tests.support import collect_multiset

CHUNKING = ChunkingConfig()


def digests(*texts: str) -> list[set[int]]:
    words = Words(pa.array(texts))
    spans = CHUNKING.spans(words)
    return [set(spans.digest[words.text[spans.first] == i]) for i in range(len(texts))]


def reference_duplicate_positions(rows, window_size: int) -> dict[int, set[int]]:
    """Return each document's word positions covered by a window also in an earlier document."""
    seen, positions_by_id = set(), {}
    for doc_id, text in sorted(rows):
        words = split_words(text)
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        positions_by_id[doc_id] = {
            i + n
            for i, w in enumerate(windows)
            if w in seen
            for n in range(window_size)
        }
        seen.update(windows)
    return positions_by_id


def test_unrolled_gear_hash_matches_rolling_hash():
    data = np.frombuffer(random.Random(0).randbytes(500), np.uint8)
    expected = [0]
    for byte in data:
        expected.append(
            ((expected[-1] << GEAR_SHIFT) + int(substring_dedup._GEAR_TABLE[byte]))
            % 2**32
        )
    assert gear_hashes(data).tolist() == expected[1:]


def test_insertion_changes_only_nearby_spans():
    text = generate_text(1, 3000, per_line=3000)
    before, after = digests(text, f"New opening. {text[:9000]} and more {text[9000:]}")
    assert len(before) > 500 and 0 < len(before - after) < 20
    assert digests("another text first", text)[1] == before


def test_spans_are_independent_of_preceding_documents():
    texts = [f"A b {seed % 10} {generate_text(seed, 60)}" for seed in range(100)]
    assert digests(*texts) == [digests(text)[0] for text in texts]


def test_passage_is_detected_regardless_of_whitespace():
    rng = random.Random(0)
    for seed in range(100):
        passage = generate_text(seed, CHUNKING.passage_words).split()
        whitespace_variants = (
            "".join(
                word + rng.choice([" ", "  ", "\t", "\n", "\r\n"]) for word in passage
            )
            for _ in range(2)
        )
        assert set.intersection(*digests(*whitespace_variants))


def test_passage_of_configured_length_is_detected_in_any_context():
    rng = random.Random(0)
    for seed in range(300):
        vocabulary = "abcdefghij" if seed % 2 else generate_text(seed, 50).split()
        passage = " ".join(rng.choices(vocabulary, k=CHUNKING.passage_words))
        texts = (
            f"{generate_text(seed + n, 1 + seed % 19)} {passage} {generate_text(seed + n + 1, 9)}"
            for n in (1, 3)
        )
        assert set.intersection(*digests(*texts))


def test_query_detects_all_long_duplicates_and_removes_only_duplicates(spark, medium):
    rows = read_table_rows(medium, "documents", "doc_id", "text")
    long_duplicates, removable = (
        reference_duplicate_positions(rows, n)
        for n in (CHUNKING.passage_words, CHUNKING.span_words)
    )
    actual = {row.doc_id: row for row in deduplicated_passages(spark, medium).collect()}
    assert len(actual) == len(rows) and sum(map(bool, long_duplicates.values())) > 50
    for doc_id, text in rows:
        remaining, removed = text.encode(), set()
        for start, end in reversed(actual[doc_id].removed_ranges):
            removed |= set(
                range(len(remaining[:start].split()), len(remaining[:end].split()))
            )
            remaining = remaining[:start] + remaining[end:]
        assert (actual[doc_id].text, actual[doc_id].removed_words) == (
            remaining.decode(),
            len(removed),
        )
        assert split_words(remaining.decode()) == [
            w for i, w in enumerate(split_words(text)) if i not in removed
        ]
        assert removed <= removable[doc_id]
        assert removed or not long_duplicates[doc_id]
    assert not any(
        reference_duplicate_positions(
            [(i, row.text) for i, row in actual.items()], 50
        ).values()
    )


def test_duplicate_lines_are_fully_removed_except_in_first_document(spark):
    passage = generate_text(9, 60, per_line=25)
    short_text = generate_text(10, CHUNKING.span_words - 1)
    cases = [
        (
            f"{passage}\nfirst\n{passage}\n{short_text}",
            f"{passage}\nfirst\n{passage}\n{short_text}",
        ),
        (f"a\n{passage}\nb", "a\nb"),
        (f"{passage}\nc", "c"),
        (f"d\n\n{passage}", "d"),
        (f" {passage}\n", ""),
        (f"e\n{passage}\nf\n{passage}\ng", "e\nf\ng"),
        (f"h\n{short_text}\ni", f"h\n{short_text}\ni"),
        (f"j\n{textwrap.fill(passage, 30, subsequent_indent='  ')}\nk", "j\nk"),
        *((f"copy{n}\n{passage}", f"copy{n}") for n in range(200)),
    ]
    docs_df = make_documents_df(
        spark, reversed([(i, text) for i, (text, _) in enumerate(cases)])
    )
    actual = dict(find_repeated_passages(docs_df).select("doc_id", "text").collect())
    assert actual == {i: expected for i, (_, expected) in enumerate(cases)}


def test_preserves_edge_case_texts_and_drops_emptied_documents(spark):
    texts = list(enumerate(EDGE_CASE_TEXTS, 100))
    docs_df = add_clashing_columns(
        make_documents_df(spark, [*texts, *EDGE_CASE_ROWS]), "digest", "removed_words"
    )
    expected_df = add_clashing_columns(
        make_documents_df(spark, [*texts, *EDGE_CASE_ROWS[1:-1]]),
        "digest",
        "removed_words",
    )
    assert collect_multiset(drop_repeated_passages(docs_df)) == collect_multiset(
        expected_df
    )


def test_dropping_emptied_documents_evaluates_udf_once(spark, capsys):
    drop_repeated_passages(make_documents_df(spark, EDGE_CASE_ROWS)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
