"""Tests for sequence packing against the underlying tokenizer and a linear-scan best fit."""

from __future__ import annotations

import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsebook.llm.packing import (
    DocumentTokenizer,
    BestFitPacker,
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
)
from lapsebook.llm.queries import TRAINING_TOKENIZER, packed_sequences
from lapsebook.llm.vocabulary import get_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_table_rows,
    add_clashing_columns,
)
from tests.support import collect_multiset


def reference_token_ids(texts, tokenizer_name=TRAINING_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_pieces(rows, capacity):
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        ids = [*ids, 2]
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            token_bytes = struct.pack(f"<{end - start}I", *ids[start:end])
            yield doc_id, chunk_index, start, end - start, token_bytes


def validate_and_count_sequences(rows, capacity) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_bin_selection_matches_linear_scan(limit):
    packer, free_capacities, n_started = BestFitPacker(64, limit), [], 0
    for length in random.Random(limit).choices(range(1, 65), k=2000):
        candidates = [space for space in free_capacities if space >= length]
        if candidates or len(free_capacities) == limit:
            free_capacities.remove(min(candidates or free_capacities))
        space, n_started = min(candidates, default=64), n_started + (not candidates)
        free_capacities += [space - length] * (space > length)
        assert packer.place(length)[1] == 64 - space
        assert (packer.open, packer.started) == (len(free_capacities), n_started)


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_whole_text_tokenization(name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("  \t\n\xa0\u2003\x85\x1f'sa1.é語", k=n % 30))
        for n in range(600)
    ]
    ids, offsets = DocumentTokenizer(get_vocabulary_path(name)).encode(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == reference_token_ids(texts, name)


def test_query_packs_all_tokens_near_optimally(spark, medium):
    actual = packed_sequences(spark, medium).collect()
    expected_chunks = reference_pieces(
        read_table_rows(medium, "documents", "doc_id", "text"), 1024
    )
    assert Counter(row[:5] for row in actual) == Counter(
        (*c[:4], zlib.crc32(c[4])) for c in expected_chunks
    )
    assert validate_and_count_sequences(actual, 1024) <= 1.02 * math.ceil(
        sum(r.length for r in actual) / 1024
    )


def test_edge_case_rows_round_trip_across_packing_partitions(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *EDGE_CASE_ROWS,
        (50, " a" * 63),
        (51, " a" * 64),
        (52, " a" * 127),
    ]
    tokenizer = DocumentTokenizer(get_vocabulary_path(TRAINING_TOKENIZER))
    chunks_df = split_into_chunks(
        add_clashing_columns(make_documents_df(spark, rows), "piece", "ids"),
        tokenizer,
        64,
    )
    packed_df = pack_chunks(
        add_clashing_columns(chunks_df, "offset"), 64, open_bins=2, lane_pieces=8
    )
    actual = packed_df.collect()
    assert Counter(row[:5] for row in actual) == Counter(reference_pieces(rows, 64))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(actual, 64) == len(sequences)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in actual
    )


def test_short_chunk_packing_is_independent_of_input_partitioning(spark):
    chunks_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * id % 60 AS length"
    )
    first_df, second_df = (
        pack_chunks(chunks_df.repartition(n), 64, lane_pieces=200) for n in (1, 5)
    )
    assert collect_multiset(first_df) == collect_multiset(second_df)
    with pytest.raises(ValueError, match="length from 1 to 64"):
        pack_chunks(chunks_df.withColumn("length", F.lit(65)), 64)
