"""Vocabulary file lookup and a word-level tokenization cache."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsebook.llm.batches import to_binary_array, flatten_to_bytes

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Takes an array of words and returns each word's token ids as bytes.
WordEncoder = Callable[[pa.Array], pa.Array | Sequence[bytes]]

MAX_CACHE_BYTES = 32 << 20
MAX_CACHED_WORD_BYTES = 64

# An encoder uses several hundred bytes per word, so uncached words are encoded in batches.
WORDS_PER_CALL = 2048

# UTF-8 leading bytes that cannot start a whitespace character. All non-ASCII Unicode spaces start
# with C2, E1, E2 or E3.
_IS_NON_SPACE_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


def _encode_in_batches(words: pa.Array, encode_words: WordEncoder) -> pa.Array:
    batches = (
        words[i : i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)
    )
    return pa.chunked_array(
        map(encode_words, batches), pa.large_binary()
    ).combine_chunks()


class WordCache:
    """Tokenizes texts word by word, storing token ids in a size-bounded cache.

    The byte-level BPE split pattern always starts a new match at a space followed by a visible
    character. Splitting at these spaces therefore yields the same ids as encoding the whole text.
    """

    def __init__(self) -> None:
        empty = pa.array([], pa.large_binary())
        self._known = pa.record_batch({"word": empty, "ids": empty})

    def encode(
        self, texts: pa.Array, encode_words: WordEncoder
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_bounds = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & _IS_NON_SPACE_BYTE[data[1:]]
        is_boundary[text_bounds - 1] = False
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)

        words = to_binary_array(data, word_bounds).dictionary_encode()
        encoded = self._ids_of(words.dictionary, encode_words)
        ids, id_bounds = flatten_to_bytes(encoded.take(words.indices))
        first_words = np.searchsorted(word_bounds, text_bounds)
        return ids.view(ID_TYPE), id_bounds[first_words] // ID_TYPE.itemsize

    def _ids_of(self, words: pa.Array, encode_words: WordEncoder) -> pa.Array:
        """Return the token ids for an array of distinct words, encoding only the cache misses."""
        hit_idx = pc.index_in(self._known["word"], words)
        is_miss = np.ones(len(words), bool)
        is_miss[hit_idx.drop_null()] = False
        new_words = words.filter(is_miss)
        new_ids = _encode_in_batches(new_words.cast(pa.large_string()), encode_words)
        ids = pa.concat_arrays([self._known["ids"].filter(hit_idx.is_valid()), new_ids])

        entries = pa.record_batch([new_words, new_ids], self._known.schema)
        cacheable = entries.filter(
            pc.less_equal(pc.binary_length(new_words), MAX_CACHED_WORD_BYTES)
        )
        cache = pa.concat_batches([self._known, cacheable])
        # Evict the newest entries first, since common words tend to be cached early.
        while len(cache) and cache.nbytes > MAX_CACHE_BYTES:
            cache = cache[: len(cache) * 3 // 4]
        self._known = cache
        return ids.take(
            np.argsort(np.append(hit_idx.drop_null(), np.flatnonzero(is_miss)))
        )
