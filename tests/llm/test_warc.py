"""Round-trip tests for WARC archives. All records and corruptions are synthetic."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import struct
from collections import Counter

import pytest
import zstandard

from lapsebook.llm.queries import archive_round_trip
from lapsebook.llm.warc import index_records, read_archives, write_archives
from lapsebook.llm.warc_format import (
    DICTIONARY_MAGIC,
    EMPTY_SKIPPABLE_FRAME,
    FRAME_MAGIC_BYTES,
    MAX_RECORD_BYTES,
    compress_records,
    format_digest,
    format_record,
    read_records,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_pages_df,
    generate_text,
    read_table_rows,
    add_clashing_columns,
)
from tests.support import collect_multiset, session_conf

PAYLOADS = [generate_text(seed, 150).encode() for seed in range(60)]


def record(payload: bytes) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2026-01-02T03:04:05Z",
        "WARC-Payload-Digest": format_digest(payload),
    }
    return format_record(fields, payload)


def read_chunked_archive(
    archive: bytes, max_record_bytes: int = MAX_RECORD_BYTES, chunk: int = 61
):
    return read_records(
        (archive[i : i + chunk] for i in range(0, len(archive), chunk)),
        max_record_bytes,
    )


def split_off_dictionary(archive: bytes) -> tuple[bytes, bytes]:
    magic, length = struct.unpack_from("<II", archive)
    assert magic == DICTIONARY_MAGIC
    return zstandard.decompress(archive[8 : 8 + length]), archive[8 + length :]


@pytest.fixture(scope="module")
def archive() -> bytes:
    return compress_records([record(payload) for payload in PAYLOADS])


def test_each_record_is_a_frame_that_requires_the_dictionary(archive):
    dictionary, frames = split_off_dictionary(archive)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for parsed, payload in zip(read_chunked_archive(archive), PAYLOADS, strict=True):
        assert decompressor.decompress(
            archive[parsed.offset :][: parsed.length]
        ) == record(payload)
    assert all(parsed.error for parsed in read_chunked_archive(frames))
    uncompressed_dict_frame = (
        struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
    )
    parsed = read_chunked_archive(
        uncompressed_dict_frame + EMPTY_SKIPPABLE_FRAME + frames
    )
    assert [r.payload for r in parsed] == PAYLOADS


def test_reads_frames_without_dictionary_content_size_or_checksum():
    payloads = [b"", b"\0" * 500_000, b"\r\n\r\nWARC/1.1\r\n\r\n"]
    compress = zstandard.ZstdCompressor(write_content_size=False).compress
    folded_header_records = (
        record(p).replace(b"WARC-Type: ", b"warc-type:\r\n\t", 1) for p in payloads
    )
    frames = b"".join(map(compress, folded_header_records))
    assert [parsed.payload for parsed in read_chunked_archive(frames)] == payloads
    assert [bool(parsed.error) for parsed in read_chunked_archive(frames, 1000)] == [
        False,
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("sound", "damaged", "complaint"),
    [
        (b"WARC/1.1", b"WARC/9.9", "WARC header"),
        (b"WARC-Date: 2026-01-02T03:04:05Z\r\n", b"", "WARC-Date is missing"),
        (b"2026-01-02T", b"yesterday ", "not a UTC time"),
        (b"WARC-Type:", b"WARC Type", "not a field"),
        (b"Length: 4", b"Length: 5", "Content-Length"),
        (b"Length: 4", b"Length: -4", "Content-Length"),
        (b"body\r\n\r\n", b"body", "blank line"),
        (b"body\r\n\r\n", b"body\r\n\r\n" + record(b"second"), "Content-Length"),
        (b"body", b"bony", "WARC-Block-Digest"),
        (b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A", "WARC-Payload-Digest"),
    ],
)
def test_invalid_record_is_reported_and_reading_continues(sound, damaged, complaint):
    valid_record = record(b"body")
    first, second = read_chunked_archive(
        compress_records([valid_record.replace(sound, damaged), valid_record])
    )
    assert complaint in first.error and first.payload is None
    assert (second.error, second.payload) == (None, b"body")


def test_corruption_is_isolated_to_the_affected_record(archive):
    target_record = list(read_chunked_archive(archive))[30]
    for offset in range(
        target_record.offset, target_record.offset + target_record.length, 3
    ):
        corrupted = bytearray(archive)
        corrupted[offset] ^= 0x55
        valid_payloads = [
            parsed.payload
            for parsed in read_chunked_archive(corrupted)
            if not parsed.error
        ]
        assert valid_payloads == PAYLOADS[:30] + PAYLOADS[31:]
    for truncated_length in range(1, target_record.length, 7):
        *preceding, last = read_chunked_archive(
            archive[: target_record.offset + truncated_length]
        )
        assert [parsed.payload for parsed in preceding] == PAYLOADS[:30] and last.error


@pytest.mark.parametrize("chunk", [1, 2, 3, 5, 4096])
def test_parsing_is_independent_of_chunk_size(archive, chunk):
    corrupted = (
        archive[:-3000]
        + b"junk"
        + FRAME_MAGIC_BYTES[:3]
        + archive[-3000:]
        + FRAME_MAGIC_BYTES
    )
    assert list(read_chunked_archive(corrupted, chunk=chunk)) == list(
        read_records([corrupted])
    )


def test_records_are_read_lazily():
    frames = iter([zstandard.compress(record(payload)) for payload in PAYLOADS])
    assert [r.payload for r in itertools.islice(read_records(frames), 3)] == PAYLOADS[
        :3
    ]
    assert len(list(frames)) == len(PAYLOADS) - 3


def test_files_are_read_byte_for_byte_across_batch_and_split_sizes(
    spark, tmp_path, archive
):
    rng = random.Random(0)
    payload_with_magic = b"".join(
        rng.randbytes(4093) + FRAME_MAGIC_BYTES for _ in range(100)
    )
    files = {
        "sound": archive,
        "two-dictionaries": archive
        + compress_records([record(p[::-1]) for p in PAYLOADS]),
        "no-dictionary": zstandard.compress(record(b"body")),
        "magic-in-payload": compress_records(
            [record(payload_with_magic), record(archive)]
        ),
        "empty": b"",
        **{f"ends-in-magic-{n}": archive + FRAME_MAGIC_BYTES[:n] for n in range(1, 5)},
    }
    for name, content in files.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.sources.binaryFile.maxLength": "1000",
    }
    expected = Counter(
        (f"{name}.warc.zst", r.offset, r.length, r.payload, r.error)
        for name, content in files.items()
        for r in read_records([content])
    )
    columns = (
        "substring_index(archive, '/', -1)",
        "offset",
        "length",
        "payload",
        "error",
    )
    for conf in (small_split_conf, {"spark.sql.files.minPartitionNum": "1"}):
        with session_conf(spark, conf):
            assert (
                collect_multiset(
                    read_archives(spark, str(tmp_path)).selectExpr(*columns)
                )
                == expected
            )


def test_edge_case_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    distinct = [
        (i, f"http://example.com/{i}", text)
        for i, text in enumerate(EDGE_CASE_TEXTS[1:], 100)
    ]
    duplicates = [(i, "http://example.com/a b\r\nX: y", "one") for i in range(40)]
    rows = [
        *distinct,
        distinct[3],
        *duplicates,
        duplicates[0],
        (None, None, None),
        (-5, "", None),
    ]
    archive_dir = f"{tmp_path}/crawl"
    write_archives(
        add_clashing_columns(make_pages_df(spark, rows), "payload", "size"),
        archive_dir,
        archive_bytes=5000,
    )
    assert len(list(tmp_path.glob("crawl/*.warc.zst"))) > 3

    records_df = read_archives(spark, archive_dir)
    responses_df = records_df.filter("record_type = 'response'").select(
        "page_id", "url", "payload"
    )
    assert collect_multiset(responses_df) == Counter(
        (i, url, text.encode()) for i, url, text in [*distinct, distinct[3]]
    )
    revisits_df = index_records(records_df).filter("record_type = 'revisit'")
    escaped_url_rows = [
        (i, "http://example.com/a%20b%0D%0AX:%20y", 3, 103, None)
        for i in [0, *range(40)]
    ]
    blank_url_rows = [(i, "about:blank", 0, 100, None) for i in (None, -5)]
    actual_df = revisits_df.select(
        "page_id", "url", "payload_bytes", "refers_to", "error"
    )
    assert collect_multiset(actual_df) == Counter(escaped_url_rows + blank_url_rows)
    assert (
        index_records(records_df.filter("page_id = 1"))
        .first()
        .error.endswith("is missing")
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_archives(make_pages_df(spark, rows), f"{tmp_path}/crawl", min_revisit_bytes=3)
    actual_df = index_records(read_archives(spark, f"{tmp_path}/crawl")).select(
        "page_id", "refers_to"
    )
    assert dict(actual_df.collect()) == {1: None, 2: None, 3: 4, 4: None}


def test_round_trip_query_lists_every_page(spark, small):
    rows = sorted(read_table_rows(small, "pages", "page_id", "html"))
    canonical_ids = {html: page_id for page_id, html in rows}

    def build_expected_row(page_id, html):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        type_and_ref = (
            ("response", None)
            if canonical_ids[html] == page_id
            else ("revisit", canonical_ids[html])
        )
        return page_id, len(html.encode()), digest, *type_and_ref

    assert collect_multiset(archive_round_trip(spark, small)) == Counter(
        build_expected_row(*row) for row in rows
    )
