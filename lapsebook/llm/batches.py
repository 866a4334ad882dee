"""Utilities for applying NumPy functions to a text column in size-bounded Arrow slices."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lapsebook.sources.files import TemporaryFolder
from lapsebook.sources.scratch import get_checkpoint_folder

SLICE_BYTES = 2 << 20

# Slice size for multi-pass code whose working arrays are twenty times the size of the text.
SMALL_SLICE_BYTES = 512 << 10

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size if it is not set."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, 4 * SLICE_BYTES)
    if spark.sparkContext in _PREPARED_CONTEXTS:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark), package_dir.name)
    zip_path = f"{folder.path}/{folder.path.rpartition('/')[2]}.zip"
    folder.write_bytes(zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folder.absolute(zip_path))
    _PREPARED_CONTEXTS.add(spark.sparkContext)


def sanitize_text(text_col: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` bytes, not counting each slice's last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = lengths_to_offsets(sizes)[:-1] // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    yield from map(slice, starts, [*starts[1:], len(texts)])
    # Workers are reused, and the Arrow memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
    text_col: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to a text column and return ``passthrough_cols``, then the ``schema`` columns.

    ``func`` takes a slice of non-null texts and returns one array or list per ``schema`` column.
    """
    prepare_workers(df.sparkSession)
    input_df = df.select(*passthrough_cols, sanitize_text(text_col))
    added_fields = StructType.fromDDL(schema).fields
    output_schema = StructType([*input_df.schema.fields[:-1], *added_fields])
    arrow_types = [to_arrow_type(field.dataType) for field in added_fields]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch.columns[-1], slice_bytes):
                *passthrough, texts = batch[row_slice].columns
                computed = map(pa.array, func(texts), arrow_types)
                yield pa.record_batch(
                    [*passthrough, *computed], names=output_schema.names
                )

    return input_df.mapInArrow(process_batches, output_schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, returning 0 for empty segments."""
    return np.diff(lengths_to_offsets(values)[bounds])


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap the segments between consecutive offsets in a binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def hash_ranges(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    hash_func: Callable,
    seed: int = 0,
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range with ``hash_func``. Ranges may overlap."""
    content = data.tobytes()
    ranges = zip(memoryview(starts), memoryview(ends))
    return np.fromiter(
        (hash_func(content[a:b], seed) for a, b in ranges), np.uint64, len(starts)
    )


def append_newlines(texts: pa.Array) -> pa.Array:
    """Append a newline to each text so that words and lines never span text boundaries."""
    return pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")


class Words:
    """Word offsets for a slice of texts, tokenized on ASCII whitespace.

    ``starts`` and ``ends`` hold each word's byte offsets in ``data``, and ``text_bounds`` each
    text's. ``bounds`` delimits each text's range of words, and ``text`` maps words to text indices.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_bounds = flatten_to_bytes(append_newlines(texts))
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.text = offsets_to_parent_indices(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the words as bytes, each followed by one space, and the offsets of those pairs."""
        keep_mask = self.in_word.copy()
        keep_mask[self.ends] = True
        normalized = self.data[keep_mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        normalized[offsets[1:] - 1] = 0x20
        return normalized, offsets

    def line_bounds(self) -> np.ndarray:
        """Return the offsets of all lines in ``data``. Each line includes its trailing newline."""
        return np.concatenate([[0], np.flatnonzero(self.data == 0x0A) + 1])
