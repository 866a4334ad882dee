"""Language identification for texts that may mix languages.

A word is a run of letters in a single script. Languages that do not use that script are excluded,
and a naive Bayes model over character n-grams scores the rest. Viterbi decoding then labels all
words in a text jointly, with a penalty for each language switch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsebook.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    to_binary_array,
    flatten_to_bytes,
    map_texts,
    offsets_to_parent_indices,
    sanitize_text,
    prepare_workers,
    iter_slices,
    append_newlines,
)
from lapsebook.llm.chains import SwitchPenalty, viterbi

UNDETERMINED = "und"

# Unicode blocks of the main scripts. All other letters are grouped under OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1

# Minimum fraction of a language's training words in a script for it to count as using that script.
MIN_SCRIPT_SHARE = 0.01

MAX_NGRAM = 4
NGRAM_BITS = 17
_N_FEATURES = (1 << NGRAM_BITS) + OTHER_SCRIPT + 1

# Caps the size of the collected and broadcast model, which takes about 0.5 MB per language.
MAX_LANGUAGES = 200

# Both in nats. One word cannot outweigh the penalty, so a lone name or loanword won't start a span.
SWITCH_PENALTY = 12.0
MAX_WORD_EVIDENCE = 6.0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LETTER_FLAG = 0x80


@cache
def _build_character_classes() -> np.ndarray:
    """Map code points to script ids (0 for non-word characters), with _LETTER_FLAG on letters."""
    scripts = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    all_chars = (
        np.arange(len(scripts), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.zeros_like(scripts)
    for match in regex.finditer(r"(\p{L}+)|\p{M}+", all_chars):
        classes[slice(*match.span())] = scripts[slice(*match.span())] | (
            _LETTER_FLAG if match[1] else 0
        )
    return classes


class _ScriptWords:
    """Lowercased words from a batch of texts, with character offsets.

    Words are dictionary-encoded, and each distinct spelling is a form. ``form`` maps words to form
    ids, ``form_script`` maps forms to script ids, and ``bounds`` holds each text's word offsets.
    """

    def __init__(self, texts: pa.Array) -> None:
        lowercased = pc.utf8_lower(append_newlines(texts))
        code_points = np.frombuffer(
            str(flatten_to_bytes(lowercased)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        self.text_bounds = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
        classes = _build_character_classes()[code_points]
        self.has_letter = (
            np.maximum.reduceat(classes, self.text_bounds[:-1]) >= _LETTER_FLAG
        )

        script_ids = classes & _LETTER_FLAG - 1
        run_starts = np.flatnonzero(np.diff(script_ids, prepend=np.uint8(0)) != 0)
        word_runs = np.flatnonzero(script_ids[run_starts])
        self.starts = run_starts[word_runs]
        self.ends = run_starts[word_runs + 1]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        words = to_binary_array(
            code_points[script_ids != 0], lengths_to_offsets(self.ends - self.starts)
        )
        words = words.dictionary_encode()
        self.form = words.indices.to_numpy()
        form_bytes, byte_offsets = flatten_to_bytes(words.dictionary)
        self._letters = form_bytes.view("<u4")
        self._letter_bounds = byte_offsets // 4
        first_letters = self._letters[self._letter_bounds[:-1]]
        self.form_script = _build_character_classes()[first_letters] & _LETTER_FLAG - 1

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (form ids, n-gram hashes) for each n-gram length, padding forms with spaces."""
        padded = np.insert(self._letters, np.repeat(self._letter_bounds, 2)[1:-1], 0x20)
        form_ids = offsets_to_parent_indices(
            self._letter_bounds + 2 * np.arange(len(self._letter_bounds))
        )
        hashes = np.ones(len(padded), np.uint64)
        for shift in range(MAX_NGRAM):
            shifted = padded[shift:]
            hashes = (hashes[: len(shifted)] + shifted) * _HASH_MULTIPLIER
            valid_starts = np.flatnonzero(form_ids[: len(shifted)] == form_ids[shift:])
            yield form_ids[valid_starts], (
                hashes[valid_starts] >> 64 - NGRAM_BITS
            ).astype(np.intp)

    def feature_counts(self) -> np.ndarray:
        """Return the count of each n-gram hash, followed by the word count for each script."""
        form_counts = np.bincount(self.form)
        ngram_counts = sum(
            np.bincount(h, form_counts[form_ids], 1 << NGRAM_BITS)
            for form_ids, h in self.ngrams()
        )
        script_counts = np.bincount(self.form_script, form_counts, OTHER_SCRIPT + 1)
        return np.concatenate([ngram_counts, script_counts]).astype(np.int64)


class LanguageModel(NamedTuple):
    """Per-language log priors and n-gram log probabilities, with an exclusion mask by script."""

    languages: list[str]
    log_prior: np.ndarray
    ngram_scores: np.ndarray
    ruled_out: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        ngram_counts, script_counts = np.hsplit(counts, [1 << NGRAM_BITS])
        frequencies = ngram_counts / ngram_counts.sum(axis=1, keepdims=True).clip(1)
        # Smooth towards the mean so that rare n-grams don't all favour a low-resource language.
        smoothed = 0.99 * frequencies + 0.01 * frequencies.mean(axis=0) + 1e-9
        word_counts = script_counts.sum(axis=1, keepdims=True).clip(1)
        uses_script = (script_counts / word_counts >= MIN_SCRIPT_SHARE).T
        is_excluded = ~uses_script & uses_script.any(axis=1, keepdims=True)
        log_prior = np.log(word_counts.ravel() / word_counts.sum())
        return cls(
            languages, log_prior, np.log(smoothed, dtype=np.float32), is_excluded
        )

    def _word_scores(self, words: _ScriptWords) -> np.ndarray:
        """Return each word's log likelihood per language, relative to its top-scoring language."""
        scores = np.zeros((len(words.form_script), len(self.languages)))
        for form_ids, hashes in words.ngrams():
            for lang_index in np.flatnonzero(
                ~self.ruled_out[np.unique(words.form_script)].all(0)
            ):
                log_probs = self.ngram_scores[lang_index][hashes]
                scores[:, lang_index] += (
                    np.bincount(form_ids, log_probs, len(scores)) / MAX_NGRAM
                )
        is_excluded = self.ruled_out[words.form_script]
        scores[is_excluded] = -np.inf
        scores = (scores - scores.max(axis=1, keepdims=True)).clip(-MAX_WORD_EVIDENCE)
        scores[is_excluded] = -np.inf
        return scores.astype(np.float32)[words.form]

    def label(self, texts: pa.Array, switch_penalty: float = SWITCH_PENALTY) -> list:
        """Return the primary language, its score and the language spans for each text."""
        words = _ScriptWords(texts)
        text_indices = offsets_to_parent_indices(words.bounds)
        scores = self._word_scores(words)
        is_first_word = np.diff(text_indices, prepend=-1) != 0
        scores[is_first_word] += self.log_prior
        labels = viterbi(scores, words.bounds, SwitchPenalty(switch_penalty))

        shape = len(texts), len(self.languages)
        letter_counts = np.bincount(
            text_indices * shape[1] + labels, words.ends - words.starts, np.prod(shape)
        )
        letter_counts = letter_counts.reshape(shape)
        primary_lang = letter_counts.argmax(axis=1)
        is_primary = labels == primary_lang[text_indices]
        logits = np.array(
            [
                np.bincount(text_indices[is_primary], s, shape[0])
                for s in scores[is_primary].T
            ]
        ).T
        posterior = np.exp(
            logits[np.arange(shape[0]), primary_lang] - np.logaddexp.reduce(logits, 1)
        )
        score = (
            posterior * letter_counts.max(axis=1) / letter_counts.sum(axis=1).clip(1)
        )

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        first_words = np.flatnonzero(is_first_word | (np.diff(labels, prepend=-1) != 0))
        last_words = np.append(first_words, len(labels))[1:] - 1
        first_words, last_words = (
            indices[words.has_letter[text_indices[first_words]]]
            for indices in (first_words, last_words)
        )
        text_starts = words.text_bounds[text_indices[first_words]]
        spans = pa.StructArray.from_arrays(
            [
                words.starts[first_words] - text_starts,
                words.ends[last_words] - text_starts,
                lang_codes.take(labels[first_words]),
            ],
            ["start", "end", "lang"],
        )
        return [
            lang_codes.take(np.where(words.has_letter, primary_lang, shape[1])),
            np.where(words.has_letter, score.clip(0, 1), 0.0),
            pa.ListArray.from_arrays(np.searchsorted(first_words, words.bounds), spans),
        ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate counts by language and feature within one partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for batch_slice in iter_slices(texts):
                counts = _ScriptWords(texts[batch_slice]).feature_counts()
                totals[language] = totals.get(language, 0) + counts
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        columns = [
            pa.repeat(language, len(feature_ids)),
            feature_ids,
            counts[feature_ids],
        ]
        yield pa.record_batch(columns, names=["lang", "feature", "count"])


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the n-gram and script counts of all rows with a ``lang``, without sampling.

    Rows with a null lang or no words are ignored. Duplicate rows are counted each time.
    Raises ValueError if ``lang`` has more than MAX_LANGUAGES distinct values.
    """
    labelled_df = docs.filter("lang IS NOT NULL")
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    prepare_workers(docs.sparkSession)
    counts_table = (
        labelled_df.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
        .mapInArrow(_count_features, "lang string, feature long, count long")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(counts_table["lang"].unique().to_pylist())
    lang_indices = pc.index_in(
        counts_table["lang"], pa.array(languages, counts_table["lang"].type)
    ).to_numpy()
    counts = np.zeros((len(languages), _N_FEATURES), np.float32)
    counts[lang_indices, counts_table["feature"].to_numpy()] = counts_table[
        "count"
    ].to_numpy()
    if not languages:
        return LanguageModel([], np.empty(0), counts, np.empty((0, 0), bool))
    return LanguageModel.from_counts(languages, counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return doc_id, lang_pred, score and spans for each row, predicted from the text alone.

    ``spans`` lists single-language segments as zero-based, end-exclusive character offsets.
    ``lang_pred`` is the language with the most letters, with ties broken alphabetically. ``score``
    is its fraction of the letters multiplied by its probability on those words.

    Texts that are null or have no letters get "und", score 0 and no spans, as do all texts if the
    model has no languages. A script unseen in training falls back to the most common language.
    Rows are processed independently, so null and duplicate ids pass through.
    """
    span_type = "array<struct<start long, end long, lang string>>"
    if not model.languages:
        return docs.select(
            "doc_id",
            F.lit(UNDETERMINED).alias("lang_pred"),
            F.lit(0.0).alias("score"),
            F.array().cast(span_type).alias("spans"),
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs,
        lambda texts: broadcast_model.value.label(texts, switch_penalty),
        f"lang_pred string, score double, spans {span_type}",
        # The score matrix is words x languages, so use smaller slices for more languages.
        slice_bytes=SLICE_BYTES * 8 // max(8, len(model.languages)),
    )
