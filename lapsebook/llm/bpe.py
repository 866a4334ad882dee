"""Byte-level BPE using longest-match tokenisation with backtracking.

A token sequence equals the standard rank-based BPE output if and only if every adjacent pair is
compatible, meaning that re-encoding the pair's bytes yields the same two tokens. The encoder picks
the longest token at each position and backtracks to shorter ones when no compatible token follows.
Dead-end positions are memoised, which keeps the running time linear in the text length.
"""

from __future__ import annotations

import base64
import math
import struct
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsebook.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    flatten_to_bytes,
    map_texts,
    prepare_workers,
)
from lapsebook.llm.vocabulary import WordCache

# Pre-tokenisation pattern for byte-level vocabularies. Tokens never cross match boundaries.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_CACHED_PAIRS = 600_000


def merge_by_rank(piece: str, ranks: Mapping[str, int]) -> list[str]:
    """Apply standard BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
    parts = list(piece)
    pair_ranks = [ranks.get(left + right, math.inf) for left, right in pairwise(parts)]
    while (min_rank := min(pair_ranks, default=math.inf)) < math.inf:
        merge_index = pair_ranks.index(min_rank)
        parts[merge_index] += parts.pop(merge_index + 1)
        del pair_ranks[merge_index]
        for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(pair_ranks))):
            pair_ranks[i] = ranks.get(parts[i] + parts[i + 1], math.inf)
    return parts


class _TokenPairCache(dict[int, bool]):
    """Lazily populated cache of token pair compatibility, keyed by ``left << 32 | right``."""

    def __init__(self, tokens: Sequence[str], ranks: Mapping[str, int]) -> None:
        self._tokens, self._ranks = tokens, ranks

    def __missing__(self, key: int) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        pair = list(
            filter(None, (self._tokens[key >> 32], self._tokens[key & 0xFFFFFFFF]))
        )
        return self.setdefault(key, merge_by_rank("".join(pair), self._ranks) == pair)


class BacktrackingEncoder:
    """Encoder for individual SPLIT_PATTERN matches. Uses max id + 1 as the "no token" sentinel."""

    def __init__(self, ranks: Mapping[str, int]) -> None:
        self._ranks = ranks
        self._none = max(ranks.values()) + 1
        tokens = [""] * (self._none + 1)
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            tokens[rank] = token
            self._automaton.add_word(token, rank)
        self._automaton.make_automaton()
        self._lengths = list(map(len, tokens))
        self._shorter = list(map(self._longest_prefix, tokens))
        self.compatible = _TokenPairCache(tokens, ranks)

    def _longest_prefix(self, token: str) -> int:
        prefixes = (token[:-suffix_length] for suffix_length in range(1, len(token)))
        return next((self._ranks[p] for p in prefixes if p in self._ranks), self._none)

    def encode(self, piece: str) -> list[int]:
        """Encode a Latin-1 piece as token ids. A piece found in the vocabulary is never split."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        lengths = self._lengths
        prefix_ids = self._shorter
        compatible = self.compatible
        sentinel, size = self._none, len(piece)
        longest_match = [sentinel] * (size + 1)
        dead_end = bytearray(size + 1)
        for last_index, token_id in self._automaton.iter(piece):
            longest_match[last_index + 1 - lengths[token_id]] = token_id

        ids = [sentinel]
        position = 0
        token_id = longest_match[0]
        while position < size:
            end = position + lengths[token_id]
            if token_id == sentinel:
                dead_end[position] = True
                position -= lengths[ids[-1]]
                token_id = prefix_ids[ids.pop()]
            elif dead_end[end] or not compatible[ids[-1] << 32 | token_id]:
                token_id = prefix_ids[token_id]
            else:
                ids.append(token_id)
                position, token_id = end, longest_match[end]
        return ids[1:]


class BytePairCodec:
    """BPE encoder and decoder backed by a rank table, where a token's rank is also its id.

    Tokens are stored as Latin-1 (one character per byte) because the automaton matches strings.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}

    @classmethod
    def load(cls, path: str) -> BytePairCodec:
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    def __getstate__(self) -> dict:
        """Pickle only the ranks; each worker builds its own automaton and caches."""
        return {"_ranks": self._ranks}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        ids, offsets = self._words.encode(texts, self._encode_words)
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. A null list decodes to empty bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
        if tokens.null_count:
            raise ValueError(
                "cannot decode an id that is null or not in the vocabulary"
            )
        data, token_offsets = flatten_to_bytes(tokens)
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return to_binary_array(data, token_offsets[lengths_to_offsets(lengths)]).cast(
            pa.binary()
        )

    def _encode_words(self, words: pa.Array) -> list[bytes]:
        return list(map(self._encode_word, words.to_numpy(zero_copy_only=False)))

    def _encode_word(self, word: str) -> bytes:
        ids = []
        for piece in SPLIT_PATTERN.findall(word):
            ids += self.pieces.encode(piece.encode().decode("latin-1"))
        return struct.pack(f"<{len(ids)}I", *ids)

    @cached_property
    def pieces(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(self._ranks)

    @cached_property
    def _words(self) -> WordCache:
        return WordCache()

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with nulls for unused ids and one trailing sentinel."""
        tokens_by_id = {
            rank: token.encode("latin-1") for token, rank in self._ranks.items()
        }
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
            pa.large_binary(),
        )


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Tokenise each document, returning doc_id and ``ids`` without special tokens.

    If ``round_trip`` is set, the same task also decodes the ids into a ``decoded`` column.
    Null and empty texts produce no tokens. Rows are processed independently, so null and duplicate
    doc_ids pass through. No shuffle is needed, and only the vocabulary is broadcast.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_codec.value.encode(texts)
        return [ids, broadcast_codec.value.decode(ids)] if round_trip else [ids]

    return map_texts(
        docs, encode, "ids array<int>" + (", decoded binary" if round_trip else "")
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode the ``ids`` column into a binary ``decoded`` column.

    The output is binary because a slice of token ids may end inside a multi-byte character. A null
    list decodes to empty bytes; an out-of-vocabulary id fails the job.
    """
    prepare_workers(encoded_df.sparkSession)
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_codec.value.decode, batches)

    return encoded_df.withColumn("decoded", decode("ids"))
