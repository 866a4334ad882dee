"""Pack tokenised documents into training sequences using bounded-space online best fit."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lapsebook.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    flatten_to_bytes,
    map_texts,
    offsets_to_parent_indices,
    prepare_workers,
)
from lapsebook.llm.vocabulary import ID_TYPE, WordCache
from lapsebook.sources.scratch import materialize

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
MAX_OPEN_BINS = 1024

# Chunks are hashed into independent buckets of about this size, each packed by a single task.
CHUNKS_PER_BUCKET = 16_384
BUCKET_BITS = 32


class DocumentTokenizer:
    """Tokenizer loaded from a ``tokenizers`` file. Treats special tokens in input as plain text."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if self._words:
            return self._words.encode(texts, self._encode_words)
        ids_per_text = [
            self._model.encode(t, add_special_tokens=False).ids
            for t in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text).astype(ID_TYPE), lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    @cached_property
    def _model(self) -> Tokenizer:
        model = Tokenizer.from_str(self._definition)
        model.encode_special_tokens = True
        model.no_truncation()
        model.no_padding()
        return model

    @cached_property
    def _words(self) -> WordCache | None:
        """The word cache, or None if the tokenizer's word splitting is incompatible with it."""
        model = self._model
        pre_tokenizer = self._model.pre_tokenizer
        splits_words = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        has_added_tokens = not all(
            token.special for token in model.get_added_tokens_decoder().values()
        )
        if splits_words and not (
            pre_tokenizer.add_prefix_space or model.normalizer or has_added_tokens
        ):
            return WordCache()
        return None

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        tokens = map(self._model.id_to_token, range(self._model.get_vocab_size()))
        return np.array([len(token or "") for token in tokens])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, finding boundaries by byte length, as offset tracking is twice as slow."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        [encoded] = self._model.encode_batch_fast(
            [word_list], True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, ID_TYPE)
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        word_offsets = flatten_to_bytes(words)[1]
        if token_offsets[-1] != word_offsets[-1]:
            raise ValueError(
                "the tokenizer splits by bytes but does not have a token for each"
            )
        return to_binary_array(ids, np.searchsorted(token_offsets, word_offsets))


class BestFitPacker:
    """Online best-fit bin packing with at most ``max_open_bins`` open bins.

    Bit f of ``_spaces`` is set when an open bin has exactly f tokens free. The best fit for a chunk
    is the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open_bins: int) -> None:
        self._capacity = capacity
        self._limit = max_open_bins
        self._spaces = 0
        self._by_space: dict[int, list[int]] = {}
        self.open = self.started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Permanently assign a chunk to a bin and return the bin id and the chunk's offset."""
        if candidate_mask := self._spaces >> length << length:
            bin_id, free_space = self._take_fullest(candidate_mask)
        else:
            if self.open == self._limit:
                self._take_fullest(self._spaces)
            bin_id, free_space = self.started, self._capacity
            self.started += 1
        if remaining := free_space - length:
            self._by_space.setdefault(remaining, []).append(bin_id)
            self._spaces |= 1 << remaining
            self.open += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, candidate_mask: int) -> tuple[int, int]:
        free_space = (candidate_mask & -candidate_mask).bit_length() - 1
        bin_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self.open -= 1
        return bin_id, free_space


def _split_token_ids(
    ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.ListArray:
    """Split each document into chunks aligned to its end, so only the first can be partial."""
    doc_lengths = np.diff(bounds)
    chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_indices = offsets_to_parent_indices(chunk_offsets)
    chunk_indices = np.arange(len(doc_indices))
    ends = doc_lengths[doc_indices] - capacity * (
        chunk_offsets[doc_indices + 1] - 1 - chunk_indices
    )
    starts = np.maximum(ends - capacity, 0)
    fields = {
        "piece": (chunk_indices - chunk_offsets[doc_indices]).astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids": to_binary_array(ids, lengths_to_offsets(ends - starts)).cast(
            pa.binary()
        ),
    }
    chunks = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(chunk_offsets, chunks)


def split_into_chunks(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return one row per chunk: doc_id, piece, start, length and ids (little-endian 32-bit ints).

    Each document is tokenised and ends with ``eos_token_id``, so a null or empty text is one token.
    Only documents longer than ``capacity`` are split, and every chunk but the first is full. Each
    row is treated as a separate document, including duplicates and rows with a null id.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_split(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = broadcast_tokenizer.value.encode(texts)
        ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
        return [
            _split_token_ids(ids_with_eos, offsets + np.arange(len(offsets)), capacity)
        ]

    schema = "pieces array<struct<piece int, start long, length long, ids binary>>"
    return map_texts(docs, encode_and_split, schema).select(
        "doc_id", F.inline("pieces")
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
    lane_pieces: int = CHUNKS_PER_BUCKET,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with doc_id, piece and length columns.

    A full chunk forms its own sequence and skips the shuffle; its id is negative and derived from
    its input position. Partial chunks are bucketed (the ``lane`` column) and ordered by hash, so
    ties, retries and partitioning do not affect the result. Each goes into the best-fitting open
    bin. If none fits and the ``open_bins`` limit is reached, the fullest bin is closed. Duplicate
    rows are all packed. Raises ValueError if a length is not between 1 and ``capacity``.
    """
    if min(capacity, open_bins, lane_pieces) < 1:
        raise ValueError("capacity, open_bins and lane_pieces must be at least 1")
    prepare_workers(chunks.sparkSession)
    row_struct = F.struct("*").alias("row")
    indexed_df = chunks.drop("sequence_id", "offset").select(
        row_struct, "length", F.monotonically_increasing_id().alias("number")
    )
    materialized_df = materialize(indexed_df, "pieces")
    is_partial = F.col("length").between(1, capacity - 1)
    is_full = F.col("length") == capacity
    n_partial, n_full, n_rows = materialized_df.agg(
        *map(F.count_if, (is_partial, is_full)), F.count("*")
    ).first()
    if n_partial + n_full != n_rows:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_bucket, packer = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            bucketed_lengths = zip(
                batch["lane"].to_pylist(), batch["length"].to_pylist()
            )
            for index, (bucket, length) in enumerate(bucketed_lengths):
                if bucket != current_bucket:
                    current_bucket = bucket
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length)
                assignments[:, index] = bucket << BUCKET_BITS | bin_id, offset
            yield pa.record_batch(
                [batch["row"], *assignments], names=["row", "sequence_id", "offset"]
            )

    n_buckets = max(1, math.ceil(n_partial / lane_pieces))
    n_partitions = min(
        n_buckets, int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    chunk_hash = F.xxhash64(F.coalesce("row.doc_id", "number"), "row.piece", "length")
    schema = (
        StructType([materialized_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    partial_chunks_df = (
        materialized_df.filter(is_partial)
        .withColumn("lane", F.pmod(chunk_hash, F.lit(n_buckets)))
        .repartitionById(n_partitions, (F.col("lane") % n_partitions).cast("int"))
        .sortWithinPartitions("lane", chunk_hash, "number")
        .mapInArrow(pack_partition, schema)
    )
    full_chunks_df = materialized_df.filter(is_full).select(
        "row", -1 - F.col("number"), F.lit(0)
    )
    return partial_chunks_df.union(full_chunks_df).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, token ``ids``, and chunk doc_ids and lengths."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
