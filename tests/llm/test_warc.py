"""Tests for reading and writing WARC archives. All records and pages, including corrupt ones, are synthetic."""

import hashlib
import io
import random
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from purser.llm import warc, warc_format
from purser.llm.warc_format import WarcError, format_record, read_archive
from tests.llm.corpora import documents, random_text
from tests.support import assert_rows_equal

PAGE_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2024-03-01T00:00:00Z",
    "WARC-Target-URI": "http://example.org/",
}
RECORD = format_record(HEADERS, b"hello")


def compress_frame(content: bytes) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True).compress(content)


def read(archive: bytes) -> list:
    return [record for _, record in read_archive(io.BytesIO(archive))]


@pytest.fixture(scope="module")
def blocks():
    rng = random.Random(0)
    return [
        f"<html><body>{random_text(rng, 80)}</body></html>".encode() for _ in range(300)
    ] + [b"x" * 400_000, b""]


@pytest.fixture(scope="module")
def archive(blocks):
    stream = io.BytesIO()
    assert warc_format.write_archive(
        stream, (format_record(HEADERS, block) for block in blocks)
    ) == len(blocks)
    return stream.getvalue()


def split_dictionary(archive: bytes) -> tuple[bytes, bytes]:
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    return zstandard.decompress(archive[8 : 8 + size]), archive[8 + size :]


def test_each_record_decompresses_independently_from_its_offset(archive, blocks):
    dictionary = zstandard.ZstdCompressionDict(split_dictionary(archive)[0])
    entries = list(read_archive(io.BytesIO(archive)))
    assert [record.payload for _, record in entries] == blocks
    for (offset, _), block in zip(entries, blocks):
        decompressed = (
            zstandard.ZstdDecompressor(dict_data=dictionary)
            .decompressobj()
            .decompress(archive[offset:])
        )
        assert decompressed == format_record(HEADERS, block)


def test_dictionary_can_be_uncompressed_but_not_missing(archive, blocks):
    dictionary, frames = split_dictionary(archive)
    raw_dict_archive = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary + frames
    )
    assert [record.payload for record in read(raw_dict_archive)] == blocks
    assert all(isinstance(result, WarcError) for result in read(frames))


def test_skippable_frame_can_exceed_dictionary_size_limit_but_not_be_truncated():
    padded = (
        compress_frame(RECORD)
        + struct.pack("<II", 0x184D2A51, 9 * 2**20)
        + bytes(9 * 2**20)
    )
    entries = list(read_archive(io.BytesIO(padded + compress_frame(RECORD))))
    assert [(offset, record.payload) for offset, record in entries] == [
        (0, b"hello"),
        (len(padded), b"hello"),
    ]
    assert "ends inside a frame" in str(read(padded[:-1])[1])


def test_writer_enforces_reader_record_size_limit(monkeypatch):
    record = format_record(HEADERS, b"x" * 1000)
    stream = io.BytesIO()
    monkeypatch.setattr(warc_format, "MAX_RECORD_BYTES", len(record))
    warc_format.write_archive(stream, [record])
    assert read(stream.getvalue())[0].payload == b"x" * 1000
    with pytest.raises(WarcError, match="longer than"):
        warc_format.write_archive(stream, [format_record(HEADERS, b"x" * 1001)])


def reference_index(pages: dict) -> list[tuple]:
    """Build the expected index for a mapping of page ID to HTML by comparing all pairs of payloads."""
    payloads = {page_id: (html or "").encode() for page_id, html in pages.items()}
    rows = []
    for page_id, payload in payloads.items():
        canonical_id = (
            max(other for other in payloads if payloads[other] == payload)
            if len(payload) >= 1000
            else page_id
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    return rows


def test_page_index_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    bodies = [
        None,
        "",
        "x" * 999,
        "x" * 1000,
        "é" * 500,
        "\r\n\r\n" * 300,
        *(random_text(rng, 200) for _ in range(30)),
    ]
    pages = {
        page_id: rng.choice([bodies[3], rng.choice(bodies)])
        for page_id in rng.sample(range(-99, 999), 200)
    }
    manifest = warc.write_pages(
        documents(spark, [(n, None, html) for n, html in pages.items()], PAGE_SCHEMA),
        str(tmp_path),
    )
    assert_rows_equal(
        warc.build_page_index(warc.read_records(manifest)).drop("url"),
        reference_index(pages),
    )


def test_reader_handles_skippable_frames_folded_headers_and_missing_content_size():
    folded = RECORD.replace(b"WARC-Type: resource", b"warc-type:\r\n\tresource")
    unsized_frame = zstandard.ZstdCompressor(write_content_size=False).compress(folded)
    records = read(
        compress_frame(RECORD)
        + struct.pack("<II", 0x184D2A50, 3)
        + b"abc"
        + unsized_frame
    )
    assert [(record.headers["warc-type"], record.payload) for record in records] == [
        ("resource", b"hello")
    ] * 2


@pytest.mark.parametrize(
    "damaged, fault",
    [
        (compress_frame(RECORD.replace(b"WARC/1.1", b"WARC/9.9")), "unknown version"),
        (
            compress_frame(RECORD.replace(b"Length: 5", b"Length: 4")),
            "Content-Length is 4",
        ),
        (
            compress_frame(RECORD.replace(b"Length: 5", b"Length: 6")),
            "Content-Length is 6",
        ),
        (compress_frame(RECORD.replace(b"Length: 5", b"Length: -5")), "not a number"),
        (
            compress_frame(RECORD.replace(b"WARC-Date", b"WARC-Mate")),
            "warc-date is missing",
        ),
        (
            compress_frame(RECORD.replace(b"WARC-Target-URI", b"WARC-Type")),
            "given twice",
        ),
        (
            compress_frame(RECORD.replace(b"WARC-Type:", b"WARC Type")),
            "malformed header",
        ),
        (
            compress_frame(RECORD.replace(b"2024-03-01T", b"yesterday ")),
            "malformed date",
        ),
        (compress_frame(RECORD.replace(b"hello", b"jello")), "digest does not match"),
        (compress_frame(RECORD + RECORD), "Content-Length is 5"),
        (compress_frame(RECORD)[:-4] + b"\0\0\0\0", "checksum"),
    ],
)
def test_corrupt_record_is_reported_and_reading_continues(damaged, fault):
    error, record = read(damaged + compress_frame(RECORD))
    assert fault in str(error) and record.payload == b"hello"


@pytest.mark.parametrize(
    "ending, fault",
    [
        (compress_frame(RECORD)[:-9], "ends inside a frame"),
        (b"junk" + compress_frame(RECORD), "no Zstandard frame"),
        (struct.pack("<II", 0x184D2A5D, 0), "not at the start"),
        (struct.pack("<II", 0x184D2A5D, 2**31), "declares a part"),
        (struct.pack("<II", 0x184D2A50, 2**31), "ends inside a frame"),
    ],
)
def test_framing_error_stops_reading(ending, fault):
    record, error = read(compress_frame(RECORD) + ending)
    assert record.payload == b"hello" and fault in str(error)


def test_round_trip_stores_large_duplicate_pages_as_revisits(spark, tmp_path):
    large = "é" * 500
    small = "é" * 499 + "x"
    adversarial = "a\r\n\r\nWARC/1.1\r\n\r\n\0" * 100_000
    pages = [
        (page_id, f"http://example.org/{page_id}", large) for page_id in range(300)
    ]
    pages += [(300, None, small), (301, "", small), (302, "http://x/ a\r\nB: ü", None)]
    pages += [(-1, "u", ""), (303, "u", adversarial)]
    pages_df = documents(spark, [*pages, pages[5], (None, "u", "no id")], PAGE_SCHEMA)
    manifest = warc.write_pages(pages_df, str(tmp_path / "a b"))
    index = warc.build_page_index(warc.read_records(manifest))

    def expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = 0 <= page_id < 299
        type_and_ref = ("revisit", 299) if is_revisit else ("response", None)
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref

    assert_rows_equal(
        index.drop("url"), [expected_row(page_id, html) for page_id, _, html in pages]
    )
    urls = index.filter("page_id IN (300, 302)").select("url")
    assert_rows_equal(urls, [("urn:page:300",), ("http://x/%20a%0D%0AB:%20%C3%BC",)])


def test_empty_input_writes_no_archives(spark, tmp_path):
    manifest = warc.write_pages(documents(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert (
        manifest.isEmpty()
        and warc.build_page_index(warc.read_records(manifest)).isEmpty()
    )


def test_strict_read_raises_and_lenient_read_returns_error_rows(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(
        compress_frame(RECORD) + compress_frame(RECORD)[:20]
    )
    (tmp_path / "empty.warc.zst").write_bytes(b"")
    archives = warc.list_archives(spark, str(tmp_path))
    lenient_df = warc.read_records(archives.union(archives), strict=False).selectExpr(
        "offset", "string(payload)", "fault"
    )
    assert_rows_equal(
        lenient_df,
        [
            (0, "hello", None),
            (len(compress_frame(RECORD)), None, "the archive ends inside a frame"),
        ],
    )
    with pytest.raises(PythonException, match="cut.warc.zst at byte"):
        warc.read_records(archives).collect()
