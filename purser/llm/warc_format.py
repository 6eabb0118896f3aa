"""Read and write WARC 1.1 records in Zstandard frames, following the IIPC's "Zstandard Compression for WARC Files".

An archive may start with a skippable frame containing a dictionary. Each record is stored in its own frame, so it
can be decoded from its offset using only that dictionary.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a standard frame, the 16 skippable frame types, and the skippable frame holding the dictionary.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

# Reader size limits, so that a corrupt length field cannot exhaust memory. The writer respects the same limits.
MAX_DICTIONARY_BYTES = 8 * 2**20
MAX_RECORD_BYTES = 2**30

# Writer settings: the dictionary size, and the size of the training sample taken from the start of an archive.
DICTIONARY_BYTES = 2**16
TRAINING_BYTES = 2 * 2**20

VERSIONS = (b"WARC/1.0", b"WARC/1.1")
MANDATORY_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
REPEATABLE_HEADERS = ("warc-concurrent-to", "warc-protocol")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
BLANK_LINE = b"\r\n\r\n"

_HEADER = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):([^\r\n]*)")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


class WarcError(ValueError):
    """An archive or record is malformed."""


class Record(NamedTuple):
    """A parsed record: its headers keyed by lowercase name, and its block with any HTTP headers stripped."""

    headers: dict[str, str]
    payload: bytes


def labelled_digest(content: bytes) -> str:
    """Return the digest of `content` in the WARC header format `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length to the given headers."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in all_headers.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def write_archive(stream: BinaryIO, records: Iterable[bytes]) -> int:
    """Write a dictionary trained on the first records, followed by all records, and return the record count.

    If there is too little data to train on, the dictionary is omitted, which the format allows.
    """
    records = iter(records)
    samples = []
    sample_bytes = 0
    while sample_bytes < TRAINING_BYTES and (record := next(records, None)) is not None:
        samples.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        stream.write(
            struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(compressed_dict))
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    count = 0
    for count, record in enumerate(chain(samples, records), 1):
        frame = compressor.compress(record)
        _require(
            max(len(record), len(frame)) <= MAX_RECORD_BYTES,
            f"a record is longer than {MAX_RECORD_BYTES} bytes",
        )
        stream.write(frame)
    return count


def read_archive(stream: BinaryIO) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield the offset of each record's frame, with either the parsed record or its error.

    Reading continues after an invalid record. It stops at a framing or dictionary error, since later records can no
    longer be located or decoded.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == FRAME_MAGIC:
                frame = _read_frame(stream, magic_bytes)
                yield offset, _decode_frame(decompressor, frame)
                offset += len(frame)
            elif magic in SKIPPABLE_MAGICS:
                size = int.from_bytes(_read_exactly(stream, 4), "little")
                if magic == DICTIONARY_FRAME_MAGIC:
                    content = _read_exactly(stream, size)
                    _require(
                        offset == 0,
                        "a dictionary frame is not at the start of the archive",
                    )
                    decompressor = _create_decompressor(content)
                else:
                    for remaining in range(size, 0, -MAX_DICTIONARY_BYTES):
                        _read_exactly(stream, min(remaining, MAX_DICTIONARY_BYTES))
                offset += 8 + size
            else:
                raise WarcError("no Zstandard frame starts here")
    except (WarcError, zstandard.ZstdError) as error:
        yield offset, WarcError(str(error))


def parse_record(content: bytes) -> Record:
    """Parse one decompressed frame, validating the version, headers, declared length and digests."""
    header_bytes, separator, body = content.partition(BLANK_LINE)
    _require(bool(separator), "the headers do not end")
    headers = _parse_headers(header_bytes)
    content_length = headers["content-length"]
    _require(
        bool(re.fullmatch("[0-9]{1,19}", content_length)),
        f"Content-Length is not a number: {content_length!r}",
    )
    block = body[: int(content_length)]
    trailer = body[int(content_length) :]
    _require(
        trailer == BLANK_LINE,
        f"Content-Length is {content_length}, but {len(body)} bytes follow the headers",
    )
    _check_digest(headers, "warc-block-digest", block)
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    # Revisit, truncated and segmented records declare the digest of a full payload that they do not contain.
    if headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, payload)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise WarcError(message)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    _require(size <= MAX_DICTIONARY_BYTES, f"a frame declares a part of {size} bytes")
    content = stream.read(size)
    _require(len(content) == size, "the archive ends inside a frame")
    return content


def _read_frame(stream: BinaryIO, magic_bytes: bytes) -> bytes:
    """Read one frame block by block, since the frame header does not include the compressed size."""
    frame = bytearray(magic_bytes + _read_exactly(stream, 1))
    frame += _read_exactly(stream, zstandard.frame_header_size(frame) - len(frame))
    checksum_bytes = 4 * zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        block_header = _read_exactly(stream, 3)
        header_bits = int.from_bytes(block_header, "little")
        is_last = header_bits & 1
        is_rle_block = (header_bits >> 1) & 3 == 1
        size = header_bits >> 3
        frame += block_header + _read_exactly(stream, 1 if is_rle_block else size)
        _require(
            len(frame) <= MAX_RECORD_BYTES,
            f"a frame is longer than {MAX_RECORD_BYTES} bytes",
        )
    return bytes(frame + _read_exactly(stream, checksum_bytes))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    _require(
        zstandard.frame_content_size(frame) <= max_bytes,
        f"a frame holds more than {max_bytes} bytes",
    )
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _create_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    """Create a decompressor from a dictionary, which may be uncompressed or compressed in its own frame."""
    if int.from_bytes(content[:4], "little") == FRAME_MAGIC:
        content = _decompress(
            zstandard.ZstdDecompressor(), content, MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)
    )


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes
) -> Record | WarcError:
    try:
        return parse_record(_decompress(decompressor, frame, MAX_RECORD_BYTES))
    except (WarcError, zstandard.ZstdError) as error:
        return WarcError(str(error))


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    version, *lines = re.sub(rb"\r\n[ \t]+", b" ", header_bytes).split(b"\r\n")
    _require(version in VERSIONS, f"unknown version {version[:20]!r}")
    headers = {}
    for line in lines:
        match = _HEADER.fullmatch(line.decode(errors="replace"))
        _require(match is not None, f"malformed header {line[:60]!r}")
        name = match[1].lower()
        value = match[2].strip(" \t")
        _require(
            name not in headers or name in REPEATABLE_HEADERS, f"{name} is given twice"
        )
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    needs_target = headers.get("warc-type") in TYPES_WITH_TARGET
    for name in (*MANDATORY_HEADERS, *(["warc-target-uri"] if needs_target else [])):
        _require(bool(headers.get(name)), f"{name} is missing")
    _require(
        headers["warc-type"] != "revisit" or "warc-profile" in headers,
        "warc-profile is missing",
    )
    _require(
        bool(_DATE.fullmatch(headers["warc-date"])),
        f"malformed date {headers['warc-date']!r}",
    )
    return headers


def _check_digest(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    """Verify a digest header, which writers may encode in base32 or hex. Unknown algorithms are skipped."""
    algorithm, _, declared_digest = headers.get(header_name, "").lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        _require(
            declared_digest.rstrip("=") in encoded_digests,
            f"{header_name} does not match the content",
        )
