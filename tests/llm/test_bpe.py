"""Test the backtracking BPE encoder against tiktoken, and that decoding round-trips exactly."""

from __future__ import annotations

import base64
import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsebook.llm import vocabulary
from lapsebook.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from lapsebook.llm.queries import MULTILINGUAL_RANKS, token_round_trip
from lapsebook.llm.vocabulary import get_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
    add_clashing_columns,
)
from tests.support import collect_multiset

BYTE_RANKS = {bytes([value]): value for value in range(256)}
SPLIT_BOUNDARY_CHARS = (
    " \t\n\r\v\x1c\x85\xa0\u1680\u2003\u2028\u3000\ufeff'stdaé1.«—語🙂"
)


def make_reference_encoder(ranks):
    pattern = SPLIT_PATTERN.pattern
    return tiktoken.Encoding(
        "t", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(get_vocabulary_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def merged():
    lines = map(
        bytes.split,
        Path(get_vocabulary_path(MULTILINGUAL_RANKS)).read_bytes().splitlines(),
    )
    return make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(SPLIT_BOUNDARY_CHARS) | st.text(st.characters(max_codepoint=0x7FF)),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, merged, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [merged(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(25))
def test_handles_unreachable_tokens_and_arbitrary_rank_order(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(100)]
    actual = BytePairCodec(ranks).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(make_reference_encoder(ranks), texts))


@pytest.mark.parametrize("unit", ["a", "ab", " ", "=", "語"])
def test_encoding_scales_linearly_with_piece_length(codec, merged, monkeypatch, unit):
    piece = unit.encode().decode("latin-1")
    compatible = codec.pieces.compatible
    lookups = []

    class LookupSpy:
        def __getitem__(self, pair: int) -> bool:
            lookups.append(pair)
            return compatible[pair]

    def count_lookups(repeats: int) -> int:
        lookups.clear()
        codec.pieces.encode(piece * repeats)
        return len(lookups)

    monkeypatch.setattr(codec.pieces, "compatible", LookupSpy())
    assert count_lookups(50_001) < 11 * count_lookups(5_001)
    assert codec.pieces.encode(piece * 3001) == merged(unit * 3001)


def test_full_word_cache_does_not_affect_encoding(codec, merged, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_CACHE_BYTES", 500)
    for text in (generate_text(1, 200), generate_text(2, 200), generate_text(1, 200)):
        assert codec.encode(pa.array([text])).to_pylist() == [merged(text)]


@pytest.mark.parametrize("ids", [[-1], [256], [10**6], [None]])
def test_decode_raises_on_unknown_token_id(ids):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        BytePairCodec(BYTE_RANKS).decode(pa.array([ids], pa.list_(pa.int32())))


def test_edge_case_rows_round_trip(spark, codec, merged):
    rows = [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_ROWS]
    encoded = encode_documents(
        add_clashing_columns(make_documents_df(spark, rows), "ids"), codec
    )
    actual = decode_documents(encoded, codec).collect()
    expected = [(i, merged(text or ""), (text or "").encode()) for i, text in rows]
    assert [tuple(row) for row in actual] == expected


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, small, merged):
    def build_expected_row(doc_id, text):
        ids = merged(text)
        ids_csv = ",".join(map(str, ids)).encode()
        return (
            doc_id,
            len(ids),
            sha256(ids_csv).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = Counter(
        build_expected_row(*row)
        for row in read_table_rows(small, "documents", "doc_id", "text")
    )
    assert collect_multiset(token_round_trip(spark, small)) == expected
