"""Quality filtering with a conditional random field that labels lines as content or boilerplate.

A document must first pass two base rules, on length and repetition. It is then kept if enough of
its words are in lines that Viterbi decoding labels as content. The features describe line
structure rather than vocabulary, so one model works for all languages.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsebook.llm.batches import (
    SMALL_SLICE_BYTES,
    Words,
    lengths_to_offsets,
    to_binary_array,
    hash_ranges,
    map_texts,
    offsets_to_parent_indices,
    sanitize_text,
    prepare_workers,
    iter_slices,
    sums,
)
from lapsebook.llm.chains import ChainCrf

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
SYMBOLS = "#*$%&|<>"

BOILERPLATE, CONTENT = 0, 1

# Limits on the training sample: number of documents and lines per document.
MAX_TRAINING_DOCUMENTS = 2000
MAX_TRAINING_LINES = 100

# A short line in at least this many sampled texts is a template. Very short lines recur by chance.
TEMPLATE_DOCUMENTS = 4
TEMPLATE_WORDS = range(3, 21)

# Line features and their weights before training. Positive weights favour the content label.
_PRIOR_WEIGHTS = {
    "constant": 0.0,
    "log_words": 1.0,
    "ends_sentence": 1.0,
    "upper_case_share": -8.0,
    "digit_share": -4.0,
    "symbol_share": -40.0,
    "punctuation_share": -8.0,
    "repeat_share": -2.0,
    "stutter_share": -8.0,
    "is_duplicate": -3.0,
    "short_first_line": 0.0,
    "short_last_line": 0.0,
}
UNTRAINED_MODEL = ChainCrf(
    np.outer(list(_PRIOR_WEIGHTS.values()), [0, 1]), 0.5 * np.eye(2)
)
PRIOR_PENALTY = 1.0

_CHARACTER_CLASSES = {
    "punctuation": string.punctuation,
    "symbol": SYMBOLS,
    "digit": string.digits,
    "upper_case": string.ascii_uppercase,
}
_CLASS_OF_BYTE = np.zeros(256, np.uint8)
for _number, _members in enumerate(_CHARACTER_CLASSES.values(), 1):
    _CLASS_OF_BYTE[list(_members.encode())] = _number

_REPORT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _repeated_trigram_mask(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by a trigram that repeats within the same text."""
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    radix = len(word_ids) + 1
    prefix_ids = _factorize(
        (text_indices[starts] * radix + word_ids[starts]) * radix + word_ids[starts + 1]
    )
    repeated_starts = starts[
        pd.Index(prefix_ids * radix + word_ids[starts + 2]).duplicated(keep=False)
    ]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


class _LineStats:
    """Statistics for each non-blank line. ``bounds`` holds each text's offsets into these lines."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words(texts)
        line_offsets = words.line_bounds()
        first_words = np.searchsorted(words.starts, line_offsets)
        nonblank_lines = np.flatnonzero(np.diff(first_words))
        word_offsets = np.append(first_words[nonblank_lines], len(words))
        self.starts = line_offsets[nonblank_lines]
        self.ends = line_offsets[nonblank_lines + 1]
        self.bounds = np.searchsorted(self.starts, words.text_bounds)
        self.text = offsets_to_parent_indices(self.bounds)
        self.number = (
            nonblank_lines - np.searchsorted(line_offsets, words.text_bounds)[self.text]
        )

        def count_per_line(byte_mask: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(byte_mask), line_offsets))[
                nonblank_lines
            ]

        word_lengths = words.ends - words.starts
        classes = _CLASS_OF_BYTE[words.data]
        self.n_words = np.diff(word_offsets)
        self.is_short = np.isin(self.n_words, TEMPLATE_WORDS)
        self.n_chars = sums(word_lengths, word_offsets) - count_per_line(
            words.data & 0xC0 == 0x80
        )
        self.n_of = {
            name: count_per_line(classes == class_id)
            for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
        }
        self.last_byte = words.data[words.ends[word_offsets[1:] - 1] - 1]

        word_ids = _factorize(
            to_binary_array(words.data[words.in_word], lengths_to_offsets(word_lengths))
        )
        repeats_previous = (np.diff(word_ids, prepend=-1) == 0) & (
            np.diff(words.text, prepend=-1) == 0
        )
        self.n_stutters = sums(repeats_previous, word_offsets)
        self.n_repeats = sums(
            _repeated_trigram_mask(word_ids, words.text), word_offsets
        )
        line_ids = _factorize(to_binary_array(words.data, line_offsets))[nonblank_lines]
        self.is_duplicate = pd.Index(
            self.text * len(line_offsets) + line_ids
        ).duplicated()

    def features(self) -> np.ndarray:
        columns = {
            "constant": np.ones(len(self.text)),
            "log_words": np.log(self.n_words.clip(max=100)),
            "ends_sentence": np.isin(self.last_byte, list(b".!?\"'"))
            | (self.last_byte >= 0x80),
            **{
                f"{name}_share": count / self.n_chars
                for name, count in self.n_of.items()
            },
            "repeat_share": self.n_repeats / self.n_words,
            "stutter_share": self.n_stutters / self.n_words,
            "is_duplicate": self.is_duplicate,
            "short_first_line": self.is_short & (np.diff(self.text, prepend=-1) != 0),
            "short_last_line": self.is_short & (np.diff(self.text, append=-1) != 0),
        }
        return np.column_stack([columns[name] for name in _PRIOR_WEIGHTS])


def assess_texts(texts: pa.Array, model: ChainCrf, min_content_share: float) -> dict:
    """Return the counts, filter flags and boilerplate lines of a batch, keyed by column name."""
    lines = _LineStats(texts)
    is_content = model.decode(lines.features(), lines.bounds) == CONTENT
    sum_per_text = partial(sums, bounds=lines.bounds)
    n_words = sum_per_text(lines.n_words)
    n_repeats = sum_per_text(lines.n_repeats)
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeats > MAX_REPEAT_PERCENT * n_words
    )
    content_share = sum_per_text(lines.n_words * is_content) / n_words.clip(1)
    boilerplate_lines = lines.number[~is_content].astype(np.int32)
    return {
        "n_words": n_words,
        "word_chars": sum_per_text(lines.n_chars),
        "n_symbols": sum_per_text(lines.n_of["symbol"]),
        "n_dup_lines": sum_per_text(lines.is_duplicate),
        "n_repeat_words": n_repeats,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
        "boilerplate_lines": pa.ListArray.from_arrays(
            lengths_to_offsets(sum_per_text(~is_content)), boilerplate_lines
        ),
    }


def _extract_training_features(texts: pa.Array) -> list[pa.Array]:
    """Return each text's line features and the hashes of its candidate template lines."""
    lines = _LineStats(texts)
    digests = hash_ranges(
        lines.words.data, lines.starts, lines.ends, xxhash.xxh3_64_intdigest
    )
    digests = pa.array(digests.view(np.int64), mask=~lines.is_short)
    return [
        pa.ListArray.from_arrays(
            lines.bounds * len(_PRIOR_WEIGHTS), lines.features().ravel()
        ),
        pa.ListArray.from_arrays(lines.bounds, digests),
    ]


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> ChainCrf:
    """Fit the line model on documents whose ``quality`` in ``labels`` is 0 or 1.

    Samples up to ``max_documents`` labelled ids by hash, then drops documents with more than
    ``max_lines`` lines. Only line features are collected to the driver. With quality 0, all lines
    are labelled boilerplate. With quality 1, lines are content unless duplicates or templates.

    Null ids, texts and qualities are ignored. Conflicting labels resolve to the lower quality, and
    texts are deduplicated. Returns UNTRAINED_MODEL if there are no labelled documents.
    """
    valid_labels_df = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    sampled_labels_df = valid_labels_df.orderBy(F.xxhash64("doc_id")).limit(
        max_documents
    )
    training_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(F.min("quality").alias("quality"))
    )
    passthrough_cols = ["quality", F.xxhash64("text").alias("lot")]
    schema = "features array<double>, digests array<long>"
    rows = (
        map_texts(
            training_df,
            _extract_training_features,
            schema,
            passthrough_cols,
            slice_bytes=SMALL_SLICE_BYTES,
        )
        .where(F.size("digests").between(1, max_lines))
        .orderBy("lot")
        .limit(max_documents)
        .collect()
    )
    if not rows:
        return UNTRAINED_MODEL

    features = np.concatenate([row.features for row in rows]).reshape(
        -1, len(_PRIOR_WEIGHTS)
    )
    doc_frequency = Counter(
        digest for row in rows for digest in set(row.digests) - {None}
    )
    is_content = np.array(
        [
            r.quality == 1 and doc_frequency[d] < TEMPLATE_DOCUMENTS
            for r in rows
            for d in r.digests
        ]
    )
    is_content &= features[:, list(_PRIOR_WEIGHTS).index("is_duplicate")] == 0
    offsets = lengths_to_offsets([len(row.digests) for row in rows])
    line_labels = np.where(is_content, CONTENT, BOILERPLATE)
    return UNTRAINED_MODEL.refitted(features, line_labels, offsets, PRIOR_PENALTY)


def assess_quality(
    docs: DataFrame,
    model: ChainCrf = UNTRAINED_MODEL,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Return doc_id, base counts, both filter flags and the boilerplate lines for each row.

    ``base_failed`` means fewer than MIN_WORDS words, or over MAX_REPEAT_PERCENT of them in repeated
    trigrams. ``kept`` requires passing those rules with ``content_share >= min_content_share``.
    ``boilerplate_lines`` is zero-based. A null, empty or blank text has all counts 0 and fails.
    Rows are processed independently, so null and duplicate ids pass through.
    """
    return map_texts(
        docs,
        lambda texts: assess_texts(texts, model, min_content_share).values(),
        _REPORT_SCHEMA,
        slice_bytes=SMALL_SLICE_BYTES,
    )


def drop_low_quality(
    docs: DataFrame,
    model: ChainCrf = UNTRAINED_MODEL,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as kept, unchanged and without a shuffle."""
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("boolean")
    def passes_quality_filter(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_slices(texts, SMALL_SLICE_BYTES):
                yield pa.array(
                    assess_texts(texts[batch_slice], model, min_content_share)["kept"]
                )

    return docs.where(passes_quality_filter(sanitize_text()))
