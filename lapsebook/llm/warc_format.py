"""Read and write Zstandard-compressed WARC records (ISO 28500).

An archive may start with a skippable frame containing a compression dictionary. Each record is
stored in its own frame, so it can be decompressed independently of the preceding records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

# Zstandard magic numbers: one for standard frames and sixteen for skippable frames, one of which
# WARC reserves for the dictionary.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")
FRAME_MAGIC_BYTES = FRAME_MAGIC.to_bytes(4, "little")
EMPTY_SKIPPABLE_FRAME = _SKIPPABLE_HEADER.pack(SKIPPABLE_MAGICS[0], 0)

# Supported WARC versions and the header fields the standard requires in every record.
VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_FIELDS = ("WARC-Record-ID", "Content-Length", "WARC-Date", "WARC-Type")

COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLES = 256
DICTIONARY_SAMPLE_BYTES = 4096

# Maximum frame size, compressed or decompressed. Larger frames are reported as errors, not decoded.
MAX_RECORD_BYTES = 1 << 30

_BLANK_LINE = b"\r\n\r\n"
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


class WarcRecord(NamedTuple):
    """A WARC record with the byte offset and length of its frame. Field names are lowercase."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes | None
    error: str | None


def format_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and length and omitting fields set to None."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        VERSIONS[-1],
        *(f"{name}: {v}" for name, v in fields.items() if v is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def compress_records(records: Sequence[bytes]) -> bytes:
    """Compress records into an archive, training a dictionary on them if there are enough."""
    stride = -(-len(records) // DICTIONARY_SAMPLES) or 1
    samples = [record[:DICTIONARY_SAMPLE_BYTES] for record in records[::stride]]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        dictionary, dict_frame = None, b""
    else:
        compressed = zstandard.compress(dictionary.as_bytes())
        dict_frame = (
            _SKIPPABLE_HEADER.pack(DICTIONARY_MAGIC, len(compressed)) + compressed
        )
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_checksum=True
    )
    return b"".join([dict_frame, *map(compressor.compress, records)])


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name.lower(), "").upper().partition(":")
    if algorithm in ("MD5", "SHA1", "SHA256", "SHA512"):
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        )
        if expected.rstrip("=") not in encoded_digests:
            raise ValueError(f"{name} does not match the content")


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into its fields and payload. Raise ValueError if it is invalid."""
    header, blank_line, rest = content.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode()).split("\r\n")
    if version not in VERSIONS or not blank_line:
        raise ValueError("the frame does not start with a WARC header")
    matches = [_FIELD.fullmatch(line) for line in lines]
    if not all(matches):
        raise ValueError("a header line is not a field")
    fields = {match[1].lower(): match[2].strip(" \t") for match in matches}
    if missing := [name for name in REQUIRED_FIELDS if not fields.get(name.lower())]:
        raise ValueError(f"{missing[0]} is missing")
    if not _DATE.fullmatch(fields["warc-date"]):
        raise ValueError("WARC-Date is not a UTC time")

    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest):
        raise ValueError("the record does not end with a blank line")
    if not fields["content-length"].isdecimal() or int(fields["content-length"]) != len(
        block
    ):
        raise ValueError(
            f"Content-Length does not match the block of {len(block)} bytes"
        )
    _verify_digest(fields, "WARC-Block-Digest", block)

    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # Revisit, truncated and segmented records declare the digest of a payload they do not contain.
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    if fields["warc-type"] != "revisit" and not is_partial:
        _verify_digest(fields, "WARC-Payload-Digest", payload)
    return fields, payload


class _ChunkBuffer:
    """Lookahead buffer over an archive, positioned at ``offset``. Chunks are fetched lazily."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._chunks = iter(chunks)
        self._ahead = bytearray()
        self.offset = 0

    def has(self, length: int) -> bool:
        while (
            len(self._ahead) < length
            and (chunk := next(self._chunks, None)) is not None
        ):
            self._ahead += chunk
        return len(self._ahead) >= length

    def peek(self, start: int, length: int) -> bytearray:
        if not self.has(start + length):
            raise ValueError("the frame is cut off")
        return self._ahead[start : start + length]

    def number(self, start: int, length: int) -> int:
        return int.from_bytes(self.peek(start, length), "little")

    def skip(self, length: int) -> None:
        del self._ahead[:length]
        self.offset += length

    def skip_to_next_frame(self) -> None:
        """Skip corrupt bytes up to the next magic number or the end of the archive."""
        self.skip(1)
        while (position := self._ahead.find(FRAME_MAGIC_BYTES)) < 0:
            self.skip(max(0, len(self._ahead) - len(FRAME_MAGIC_BYTES) + 1))
            if not self.has(len(FRAME_MAGIC_BYTES)):
                position = len(self._ahead)
                break
        self.skip(position)


def _read_next_frame(buffer: _ChunkBuffer, max_bytes: int) -> bytearray:
    """Return the next frame without consuming it, computing its length from the headers alone."""
    magic = buffer.number(0, 4)
    if magic in SKIPPABLE_MAGICS:
        length = _SKIPPABLE_HEADER.size + buffer.number(4, 4)
    elif magic == FRAME_MAGIC:
        length = zstandard.frame_header_size(buffer.peek(0, 5))
        is_last = False
        has_checksum = zstandard.get_frame_parameters(
            buffer.peek(0, length)
        ).has_checksum
        while not is_last and length <= max_bytes:
            header = buffer.number(length, 3)
            is_last, is_rle = header & 1, header >> 1 & 3 == 1
            length += 3 + (1 if is_rle else header >> 3)
        length += 4 * has_checksum
    else:
        raise ValueError("no Zstandard frame starts here")
    if length > max_bytes:
        raise ValueError(f"the frame takes up more than {max_bytes} bytes")
    return buffer.peek(0, length)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytearray, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ValueError(f"the frame expands to more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _build_decompressor(
    dict_frame: bytearray, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the frame's dictionary, which may itself be compressed."""
    dict_data = dict_frame[_SKIPPABLE_HEADER.size :]
    if dict_data.startswith(FRAME_MAGIC_BYTES):
        dict_data = _decompress(zstandard.ZstdDecompressor(), dict_data, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(bytes(dict_data)))


def read_records(
    chunks: Iterable[bytes], max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[WarcRecord]:
    """Yield an archive's records one frame at a time from byte chunks of any size.

    Corrupt data yields a record with ``error`` set, and reading continues.
    """
    buffer = _ChunkBuffer(chunks)
    decompressor = zstandard.ZstdDecompressor()
    while buffer.has(1):
        offset, content = buffer.offset, None
        try:
            frame = _read_next_frame(buffer, max_record_bytes)
            if frame.startswith(FRAME_MAGIC_BYTES):
                content = _decompress(decompressor, frame, max_record_bytes)
            elif buffer.number(0, 4) == DICTIONARY_MAGIC:
                decompressor = _build_decompressor(frame, max_record_bytes)
            buffer.skip(len(frame))
            if content is not None:
                yield WarcRecord(offset, len(frame), *parse_record(content), None)
        except (ValueError, zstandard.ZstdError) as error:
            if content is None:
                buffer.skip_to_next_frame()
            yield WarcRecord(offset, buffer.offset - offset, {}, None, str(error))
