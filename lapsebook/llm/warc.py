"""Read and write Zstandard WARC archives, storing duplicate payloads as revisit records."""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsebook.frames import union_all
from lapsebook.llm.batches import SLICE_BYTES, prepare_workers
from lapsebook.llm.groups import add_group_representative
from lapsebook.llm.warc_format import (
    EMPTY_SKIPPABLE_FRAME,
    FRAME_MAGIC_BYTES,
    MAX_RECORD_BYTES,
    WarcRecord,
    compress_records,
    format_record,
    read_records,
)
from lapsebook.operators.skew import salted_left_join
from lapsebook.session import run_concurrently
from lapsebook.sources.files import HadoopFileSystem
from lapsebook.sources.scratch import materialize

Item = TypeVar("Item")

EXTENSION = ".warc.zst"

# Roll over to a new archive once the uncompressed records reach this size.
ARCHIVE_BYTES = 16 << 20

# Line delimiter for reading archives as text. These bytes start every frame and occur by chance
# about every 64 KB within one, so lines in a valid archive stay short.
_SEPARATOR = FRAME_MAGIC_BYTES[:2]

# Spark's Zstandard decoder does not support dictionaries. This codec passes raw bytes through,
# unsplit and in order. Its config key has a longer name in Spark's shaded Hadoop client.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": EXTENSION,
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": EXTENSION,
    "pathGlobFilter": f"*{EXTENSION}",
    "encoding": "ISO-8859-1",
    "lineSep": _SEPARATOR.decode("ISO-8859-1"),
}

# The WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"
UNKNOWN_URL = "about:blank"

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def _batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Yield batches of consecutive items, flushing when the total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _make_record_id(key: dict) -> str:
    name = f"{key['rank']}/{key['variant']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"


def _serialize_page(page: dict, date: str) -> bytes:
    is_revisit = page["leader"] is not None
    url = _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), page["url"] or UNKNOWN_URL
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["key"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _make_record_id(page["leader"]) if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        fields, _HTTP_HEAD.format(page["size"]).encode() + (page["payload"] or b"")
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Replace each duplicate ``payload`` with the key (``leader``) of the page that stores it."""
    page_id = F.col("page_id").cast("long")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    key = F.struct(
        page_id.isNull().alias("anonymous"),
        F.bitwise_not(page_id).alias("rank"),
        F.xxhash64("url", payload).alias("variant"),
    )
    rows = pages.select(
        key.alias("key"),
        page_id.alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        F.length(payload).alias("size"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        payload.alias("payload"),
    )
    # SHA-1 collisions can be forged, so deduplicate on SHA-256.
    digests = rows.where(F.col("size") >= min_revisit_bytes).withColumn(
        "sha256", F.unhex(F.sha2("payload", 256))
    )
    grouped = add_group_representative(
        materialize(digests.drop("payload"), "payload-digests"), "sha256", "key"
    )
    revisits = materialize(
        grouped.where("key <> leader").drop("sha256", "group_size"), "revisits"
    )
    return union_all([rows.join(revisits.select("key"), "key", "left_anti"), revisits])


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row to archives in a new ``output_dir``, dated now by default.

    The payload is the UTF-8 encoded html, or empty if null. Among identical payloads of at least
    ``min_revisit_bytes``, the largest page_id is written as a response and the rest as revisits.
    Null ids rank lowest, and ties between different urls with the same id are broken by hash.
    Exact duplicate rows produce duplicate records. A null or empty url is written as UNKNOWN_URL,
    and spaces and control characters in urls are percent-encoded.

    Output goes through Spark's text writer, so any Hadoop file system works and task retries are
    idempotent. The writer appends a line separator to each file, so it is set to an empty frame.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for records in _batch_by_size(
            (_serialize_page(row, date) for row in rows), len, archive_bytes
        ):
            yield pa.record_batch({"archive": [compress_records(records)]})

    archives = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        build_archives, "archive binary"
    )
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep=EMPTY_SKIPPABLE_FRAME.decode())

    fs = HadoopFileSystem(spark, output_dir)
    part_files = (
        f"{output_dir}/{name}" for name in fs.names(output_dir) if name.endswith(".txt")
    )
    run_concurrently(
        spark,
        lambda path: fs.rename(path, path.removesuffix(".txt") + EXTENSION),
        part_files,
    )


def _decoded_size(record: WarcRecord) -> int:
    return record.length + len(record.payload or b"")


def _reassemble_file_bytes(lines: Iterable[bytes], file_bytes: int) -> Iterator[bytes]:
    """Rebuild a file's bytes from its lines, using the file size to detect a trailing separator."""
    for line in lines:
        chunk = (line + _SEPARATOR)[:file_bytes]
        file_bytes -= len(chunk)
        yield chunk


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the archives under ``path`` into a DataFrame with one row per record.

    The columns are archive, offset and length of the record's frame, record_id, record_type, url,
    page_id, refers_to_record, payload_digest, all header ``fields``, ``payload`` and ``error``.
    Checksums, required fields, lengths and digests are validated. An invalid record or corrupt
    byte range produces a row with its location and an ``error``; later records are still read.

    Files are streamed in parallel. A task holds only a few records in memory at a time, regardless
    of archive size. An empty file produces no records.
    """
    prepare_workers(spark)
    schema = StructType.fromDDL(
        "archive string, offset long, length long, fields map<string, string>,"
        " payload binary, error string"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for (file_path, file_bytes), file_rows in groupby(input_rows, itemgetter(0, 1)):
            chunks = _reassemble_file_bytes(
                (line for _, _, line in file_rows), file_bytes
            )
            parsed_records = read_records(chunks, max_record_bytes)
            for rows in _batch_by_size(parsed_records, _decoded_size, SLICE_BYTES):
                yield pa.record_batch(
                    [[file_path] * len(rows), *zip(*rows)], schema=arrow_schema
                )

    lines = spark.read.load(path, "text", **_PASSTHROUGH_CODEC_OPTIONS).select(
        "_metadata.file_path", "_metadata.file_size", F.col("value").cast("binary")
    )
    fields = F.col("fields")
    records = lines.mapInArrow(parse_archives, schema)
    return records.withColumns(
        {
            "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"],
            "url": fields["warc-target-uri"],
            "page_id": fields[PAGE_ID_FIELD.lower()].try_cast("long"),
            "refers_to_record": fields["warc-refers-to"],
            "payload_digest": fields["warc-payload-digest"],
        }
    )


def index_records(records: DataFrame) -> DataFrame:
    """Build a record index: drop payloads and headers, and add ``payload_bytes`` and ``refers_to``.

    For a revisit, these are the size and page_id of the referenced response. If no response matches
    that id and digest, both are null and the revisit gets an ``error``.
    """
    is_revisit = F.col("record_type") == "revisit"
    response_id = F.when(is_revisit, F.col("refers_to_record")).otherwise(
        F.col("record_id")
    )
    keyed = records.withColumns(
        {
            "own_bytes": F.length("payload").cast("long"),
            "holder": F.struct(response_id.alias("id"), "payload_digest"),
            "place": F.xxhash64("archive", "offset"),
        }
    )
    index = materialize(keyed.drop("payload", "fields"), "records")
    responses = (
        index.where("record_type = 'response'")
        .groupBy("holder")
        .agg(F.max("page_id").alias("held_by"), F.max("own_bytes").alias("held_bytes"))
    )
    unresolved_error = F.when(
        is_revisit & F.col("held_bytes").isNull(), "the revisited response is missing"
    )
    resolved = salted_left_join(index, responses, "holder", "place").withColumns(
        {
            "payload_bytes": F.when(is_revisit, F.col("held_bytes")).otherwise(
                F.col("own_bytes")
            ),
            "refers_to": F.when(is_revisit, F.col("held_by")),
            "error": F.coalesce("error", unresolved_error),
        }
    )
    return resolved.drop("own_bytes", "holder", "place", "held_by", "held_bytes")
