"""Read Zstandard-compressed WARC archives, and write pages to them with large payloads deduplicated."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, sha1, sha2, unhex

from purser.llm.batches import map_rows
from purser.llm.corpus import deduplicate_by_id, text_or_empty
from purser.llm.shards import create_shard, repartition_by_file, open_stream
from purser.llm.warc_format import (
    WarcError,
    format_record,
    labelled_digest,
    read_archive,
    write_archive,
)
from purser.operators.skew import HotKeys, salted_join
from purser.sources.filesystem import qualify_path
from purser.sources.store import StoredTable
from purser.workspace import stage

ARCHIVE_SUFFIX = ".warc.zst"
PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Characters left unescaped in a URI, in addition to letters, digits and `_.-~`.
URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

RECORD_SCHEMA = (
    "path string, offset long, headers map<string,string>, payload binary, fault string"
)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of every archive under a folder that has no manifest, such as crawler output."""
    files = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=f"*{ARCHIVE_SUFFIX}"
    )
    return files.load(folder).select("path")


def read_records(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read the archives listed in `path` into rows of path, offset, headers (lowercase names), payload and fault.

    Each task streams one archive: it loads the dictionary from the leading skippable frame, then decodes one frame
    per record and validates its checksum, headers, length and digests. With `strict`, any error fails the read;
    otherwise it produces a row with only path, offset and fault set. Null paths are skipped, duplicate paths are read
    once, and an empty file or input yields no rows. Extra columns are ignored.

    Skippable frames may be any size. A dictionary over 8 MiB or a record over 1 GiB is an error.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in rows:
            with open_stream(path) as stream:
                for offset, result in read_archive(stream):
                    if not isinstance(result, WarcError):
                        yield path, offset, result.headers, result.payload, None
                    elif strict:
                        raise WarcError(f"{path} at byte {offset}: {result}")
                    else:
                        yield path, offset, None, None, str(result)

    return map_rows(
        repartition_by_file(archives.select("path").dropna().distinct()),
        read_partition,
        RECORD_SCHEMA,
    )


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write `pages` (page_id, url, html) as archives in a shared folder and return the manifest (path, n_records).

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest id is written as a
    response record and the rest as revisit records that reference it. Null html becomes an empty payload, a null or
    empty URL becomes `urn:page:<id>`, and characters not allowed in a URI are percent-encoded. Ids are handled by
    `deduplicate_by_id`. Empty input produces no archive, and extra columns are ignored. A record that would exceed the
    reader's 1 GiB limit fails the job. The manifest is also saved in the folder and is overwritten on a rerun.
    """
    spark = pages.sparkSession
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id")
    pages = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    pages_with_refs = pages.join(
        _find_revisits(pages, min_revisit_bytes), "page_id", "left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    manifest = map_rows(
        pages_with_refs,
        partial(_write_partition, qualify_path(spark, folder), date),
        "path string, n_records long",
    )
    return StoredTable(spark, f"{folder}/manifest").write(manifest)


def build_page_index(records: DataFrame) -> DataFrame:
    """Return one row per page from records written by `write_pages`, resolving each revisit to its response.

    Columns: page_id, payload_bytes and payload_digest (hex SHA-1) of the full payload, record_type, refers_to (the
    response's page id, for a revisit) and url. A revisit whose response is missing from `records` gets nulls.
    """
    headers = col("headers")
    entries = stage(
        records.filter(headers[PAGE_ID_HEADER.lower()].isNotNull()).select(
            headers[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response_id"
            ),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
    )
    responses = entries.filter("record_type = 'response'")
    revisits = entries.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    payloads = responses.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    resolved = salted_join(revisits, payloads, ["response_id"], ["page_id"], "left")
    page_index = responses.unionByName(resolved, allowMissingColumns=True)
    return page_index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to the page that stores its payload. Uses SHA-256, as SHA-1 collisions can be forged."""
    large_pages = pages.filter(octet_length("payload") >= min_bytes)
    digests = stage(
        large_pages.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("size")
    )
    duplicate_groups = stage(groups.filter("size > 1"))
    duplicates = HotKeys.from_sizes(duplicate_groups, ["digest"], "size").join(
        digests, duplicate_groups, ["page_id"]
    )
    return duplicates.filter("page_id != refers_to").select("page_id", "refers_to")


def _write_partition(folder: str, date: str, pages: Iterator[tuple]) -> Iterator[tuple]:
    if (first := next(pages, None)) is not None:
        path, stream = create_shard(folder, ARCHIVE_SUFFIX)
        with stream:
            count = write_archive(
                stream,
                (_format_page_record(date, *page) for page in chain([first], pages)),
            )
        yield path, count


def _format_page_record(
    date: str, page_id: int, url: str | None, payload: bytes, refers_to: int | None
) -> bytes:
    digest = labelled_digest(payload)

    def make_record_id(target_page_id: int) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{date}/{target_page_id}/{digest}').urn}>"

    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, safe=URI_SAFE_CHARS) if url else f"urn:page:{page_id}"
        ),
        PAGE_ID_HEADER: str(page_id),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if refers_to is None:
        return format_record(headers, http_headers.encode() + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(refers_to),
    }
    return format_record(headers | revisit_headers, http_headers.encode())
