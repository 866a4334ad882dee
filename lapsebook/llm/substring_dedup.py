"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash is computed over the whitespace-normalized text. A chunk ends after each word
whose hash is the minimum in a sliding window of ``window_words`` words. Boundaries depend only on
nearby bytes, so an insertion shifts only the boundaries around it. Unlike a bit mask, this rule
also bounds the chunk length. Short chunks match by chance too often, so each is hashed together
with enough following chunks to form a span of a minimum length. Spans are deduplicated by that
digest, which matches a passage regardless of line wrapping or indentation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsebook.frames import prevent_filter_pushdown
from lapsebook.llm.batches import (
    Words,
    lengths_to_offsets,
    to_binary_array,
    hash_ranges,
    sanitize_text,
    prepare_workers,
    iter_slices,
    sums,
)
from lapsebook.llm.groups import document_key, make_sort_key

# The 32-bit hash shifts by 4 bits per byte, so it depends on the last 8 bytes (at most 4 words).
GEAR_SHIFT = 4
GEAR_BYTES = 32 // GEAR_SHIFT
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32
)


class Spans(NamedTuple):
    """Runs of consecutive chunks, as word index ranges ``[first, stop)`` with their digests."""

    first: np.ndarray
    stop: np.ndarray
    digest: np.ndarray


@dataclass(frozen=True)
class ChunkingConfig:
    """Content-defined chunking parameters.

    Shared passages of at least ``passage_words`` words are always detected; those shorter than
    ``span_words`` never are.
    """

    passage_words: int = 50
    window_words: int = 8

    def __post_init__(self) -> None:
        if min(self.window_words, self.span_words) < 1:
            raise ValueError(
                "window_words must be positive and under half of passage_words"
            )

    @property
    def span_words(self) -> int:
        """Minimum number of words between a passage's outermost context-independent boundaries."""
        return self.passage_words - 2 * (self.window_words - 1) - GEAR_BYTES // 2

    def cuts(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return chunk boundaries as word indices, given the hash at the end of each word."""
        minima = hashes.astype(np.uint64) << 32 | np.arange(len(words), dtype=np.uint64)
        width = 1
        while width < self.window_words:
            step = min(width, self.window_words - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        in_same_text = words.text[: len(minima)] == words.text[width - 1 :]

        is_boundary = np.zeros(len(words) + 1, bool)
        is_boundary[words.bounds] = True
        is_boundary[minima[in_same_text].astype(np.uint32) + 1] = True
        return np.flatnonzero(is_boundary)

    def spans(self, words: Words) -> Spans:
        """Return the shortest span of at least ``span_words`` from each boundary to a later one.

        Spans between line ends and chunk boundaries are also included, so that a passage of whole
        lines is removed along with its first and last few words.
        """
        normalized, offsets = words.single_spaced()
        text_starts = offsets[words.bounds[words.text]]
        boundaries = self.cuts(
            words, _gear_hash_ranges(normalized, text_starts, offsets[1:] - 1)
        )
        line_ends = np.unique(np.searchsorted(words.starts, words.line_bounds()))
        anchors = np.append(
            boundaries, np.setdiff1d(line_ends, boundaries, assume_unique=True)
        )
        forward_stops = boundaries.take(
            np.searchsorted(boundaries, anchors + self.span_words), mode="clip"
        )
        backward_starts = boundaries.take(
            np.searchsorted(boundaries, line_ends - self.span_words, "right") - 1,
            mode="clip",
        )
        first = np.append(anchors, backward_starts)
        stop = np.append(forward_stops, line_ends)
        valid = np.flatnonzero(stop - first >= self.span_words)
        valid = valid[words.text[first[valid]] == words.text[stop[valid] - 1]]
        first, stop = first[valid], stop[valid]
        digests = hash_ranges(
            normalized, offsets[first], offsets[stop], xxhash.xxh3_64_intdigest
        )
        return Spans(first, stop, digests.view(np.int64))


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << GEAR_SHIFT) + gear[byte]`` at each byte, vectorized by doubling."""
    hashes, width = _GEAR_TABLE[data], 1
    while width < GEAR_BYTES:
        hashes[width:] += hashes[:-width] << GEAR_SHIFT * width
        width *= 2
    return hashes


def _gear_hash_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the gear hash of each byte range, excluding the contribution of preceding bytes."""
    prefix_hashes = np.append(np.uint32(0), gear_hashes(data))
    shifts = GEAR_SHIFT * np.minimum(ends - starts, GEAR_BYTES).astype(np.uint32)
    return prefix_hashes[ends] - (prefix_hashes[starts] << shifts)


def _compute_span_digests(
    batch: pa.RecordBatch, chunking: ChunkingConfig
) -> pa.RecordBatch:
    """Return one row per document and span digest.

    ``beaten`` flags digests that also occur in a document with a smaller key in this batch.
    """
    words = Words(batch["text"])
    spans = chunking.spans(words)
    order = pc.sort_indices(
        batch, [("id", "ascending"), ("variant", "ascending")]
    ).to_numpy()
    keys = list(
        zip(*(batch[name].take(order).to_pylist() for name in ("id", "variant")))
    )
    doc_rank = np.empty(len(batch), np.int64)
    doc_rank[order] = np.cumsum(
        [key != prev_key for prev_key, key in zip([None, *keys], keys)]
    )

    text_idx = words.text[spans.first]
    digest_idx = (
        pa.array(spans.digest).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    _, unique_idx = np.unique(
        digest_idx * (len(batch) + 1) + doc_rank[text_idx], return_index=True
    )
    columns = {
        "id": batch["id"].take(text_idx[unique_idx]),
        "variant": batch["variant"].take(text_idx[unique_idx]),
        "digest": spans.digest[unique_idx],
        "beaten": np.diff(digest_idx[unique_idx], prepend=-1) == 0,
    }
    return pa.record_batch(columns)


def _find_duplicate_digests(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the digests shared with an earlier document, for each document ``key`` with any."""

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield _compute_span_digests(batch[row_slice], chunking)

    keyed = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    rows = keyed.select("key.id", "key.variant", "text").mapInArrow(
        digest_batches, "id long, variant long, digest long, beaten boolean"
    )
    # Only one row per slice can be a digest's first occurrence. The rest are known duplicates and
    # are salted, so a passage shared by a third of the corpus does not skew a single task.
    salt = F.when(F.col("beaten"), F.hash("id", "variant"))
    digest_window = Window.partitionBy("digest", "lane").orderBy(
        F.asc_nulls_last("id"), "variant"
    )
    return (
        rows.select("id", "variant", "digest", salt.alias("lane"))
        .withColumn("rank", F.rank().over(digest_window))
        .filter("lane IS NOT NULL OR rank > 1")
        .groupBy(make_sort_key(F.col("id"), F.col("variant")).alias("key"))
        .agg(F.collect_set("digest").alias("repeated"))
    )


def _remove_spans(
    texts: pa.Array, digests: pa.ListArray, chunking: ChunkingConfig
) -> pa.StructArray:
    """Remove spans matching ``digests``; return each text, its removed word count and byte ranges."""
    words = Words(texts)
    spans = chunking.spans(words)
    duplicates = pa.table(
        {"text": pc.list_parent_indices(digests), "digest": digests.flatten()}
    )
    matches = pa.table({"text": words.text[spans.first], **spans._asdict()})
    matches = matches.join(
        duplicates, ["text", "digest"], join_type="left semi", use_threads=False
    )
    opened, closed = (
        np.bincount(matches[c], minlength=len(words) + 1) for c in ("first", "stop")
    )
    removed_from = np.where(np.cumsum(opened - closed)[:-1] > 0, words.text, -1)
    transitions = np.flatnonzero(np.diff(removed_from, prepend=-1, append=-1))
    runs = np.flatnonzero(removed_from[transitions[:-1]] >= 0)
    first = transitions[runs]
    stop = transitions[runs + 1]

    # Remove the whitespace on one side of each run, preserving the side that has a line break.
    text_idx = words.text[first]
    line_idx = np.searchsorted(words.line_bounds(), words.starts, "right")
    at_text_start = first == words.bounds[text_idx]
    at_text_end = stop == words.bounds[text_idx + 1]
    gap_before = np.where(
        at_text_start, words.text_bounds[text_idx], words.ends[first - 1]
    )
    next_word_starts = words.starts.take(stop, mode="clip")
    gap_after = np.where(
        at_text_end, words.text_bounds[text_idx + 1] - 1, next_word_starts
    )
    at_line_end = at_text_end | (line_idx[stop - 1] != line_idx.take(stop, mode="clip"))
    starts = np.where(at_line_end, gap_before, words.starts[first])
    ends = np.where(at_text_start | ~at_line_end, gap_after, words.ends[stop - 1])

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.text_bounds[1:] - 1] = False
    for start, end in zip(starts, ends):
        keep_mask[start:end] = False
    run_bounds = np.searchsorted(first, words.bounds)
    sizes = np.diff(words.text_bounds) - 1 - sums(ends - starts, run_bounds)
    text_start = words.text_bounds[text_idx]
    ranges = pa.StructArray.from_arrays(
        [starts - text_start, ends - text_start], ["start", "end"]
    )
    columns = {
        "text": to_binary_array(words.data[keep_mask], lengths_to_offsets(sizes)).cast(
            pa.string()
        ),
        "removed_words": sums(stop - first, run_bounds),
        "removed_ranges": pa.ListArray.from_arrays(run_bounds, ranges),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _apply_span_removal(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return each ``row`` with deduplicated text, plus an ``edit`` struct describing the change."""
    prepare_workers(docs.sparkSession)

    @F.arrow_udf(
        "text string, removed_words long, removed_ranges array<struct<start long, end long>>"
    )
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, digests in batches:
            for row_slice in iter_slices(texts):
                yield _remove_spans(texts[row_slice], digests[row_slice], chunking)

    rows = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    has_duplicates = F.col("repeated").isNotNull()
    # Texts with nothing to remove never leave the JVM.
    edit = remove_spans_udf(
        F.when(has_duplicates, sanitize_text("row.text")).otherwise(""), "repeated"
    )
    text = F.when(has_duplicates, F.col("edit.text")).otherwise(F.col("row.text"))
    return (
        rows.join(_find_duplicate_digests(docs, chunking), "key", "left")
        .withColumn("edit", edit)
        .select(F.col("row").withField("text", text).alias("row"), "edit")
    )


def find_repeated_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return doc_id, deduplicated ``text``, removed_words and removed_ranges for every input row.

    Passages match if their words are identical. All occurrences of a span are kept in the document
    with the smallest id that contains it, and removed from all others. A passage of whole lines is
    removed entirely. For a passage within a line, the few words before its first chunk boundary
    and after its last may remain. Words are never split. Ranges are zero-based, end-exclusive UTF-8
    byte offsets into the original text. The result is independent of row order and partitioning.

    Null, empty and short texts are unchanged; a fully duplicated text becomes empty. Null ids sort
    last, and ties between different texts with the same id are broken by hash. Rows with the same
    id and text are treated as one document and get the same result.
    """
    return _apply_span_removal(docs.select("doc_id", "text"), chunking).select(
        "row.*", "edit.removed_words", "edit.removed_ranges"
    )


def drop_repeated_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages`` and drop rows that become empty."""
    should_keep = F.expr("edit.removed_words = 0 OR edit.text <> '' AS stays")
    edited = _apply_span_removal(docs, chunking).select("row", should_keep)
    return prevent_filter_pushdown(edited, "stays").filter("stays").select("row.*")
