"""Read and write web pages as WARC archives, deduplicating identical payloads."""

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import warc_records
from tidelog.llm.filesets import MANIFEST_NAME, read_files, read_manifest, write_files
from tidelog.llm.lookups import DEMAND_COLUMN, LookupTable
from tidelog.llm.warc_records import CorruptArchiveError, WarcRecord
from tidelog.llm.workers import batch_by_size, encode_utf8
from tidelog.storage.folders import Folder
from tidelog.storage.scratch import scratch_scope, stage

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long,"
    " payload_bytes long, payload_digest string, payload binary, archive string, offset long"
)

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length: *(\d+)", re.IGNORECASE)
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD_BYTES = 1_000


@scratch_scope()
def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1_000,
    captured: datetime | None = None,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row, with one archive per partition.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    page_id becomes the `response`, and the rest become `revisit` records that reference it.
    Duplicates are found by grouping on digests rather than full payloads. Records are timestamped
    with `captured`, which defaults to the current time.

    Null html is written as an empty payload, and payloads are never truncated. A null url or
    page_id is omitted from the header, and a null page_id sorts lowest. Rows tied for the largest
    page_id are all written as responses. Spaces and control characters in a url are
    percent-encoded. Empty input produces a directory with no archives. Other columns are ignored.
    """
    warc_date = (
        (captured or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", encode_utf8("html").alias("payload")
    )
    # Deduplicate on SHA-256, because SHA-1 is vulnerable to collision attacks.
    hashed_payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed_payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias(DEMAND_COLUMN),
        )
        .filter(F.col(DEMAND_COLUMN) > 1)
    )
    is_revisit = ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    records = LookupTable(originals, "content").join(hashed_payloads)
    records = records.select(
        *payloads.columns,
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.when(is_revisit, F.col("original")).alias("original"),
    )
    write_files(
        records,
        path,
        _SUFFIX,
        lambda rows, stream: _write_archive(rows, stream, warc_date),
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the `.warc.gz` archives under `path`, using `RECORD_SCHEMA`.

    Each archive is streamed by a single task. Lengths, gzip checksums and digests are verified, and
    a corrupt record fails the read with its archive path and offset. For a revisit, `payload` is
    empty, while `payload_bytes` and `payload_digest` (hex) describe the referenced payload.
    `page_id` and `refers_to` are null in archives written by other tools.
    """
    if (Folder(spark, path) / MANIFEST_NAME).exists():
        archives = read_manifest(spark, path)
    else:
        options = {"pathGlobFilter": f"*{_SUFFIX}", "recursiveFileLookup": "true"}
        archives = spark.read.load(path, "binaryFile", **options)
    return read_files(archives.select("path"), RECORD_SCHEMA, _read_archive)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read `page_id`, `url` and `html` for each response and revisit in the archives under `path`.

    A revisit resolves to the payload of the response it references, or null if that is missing.
    Records written by other tools are matched on payload digest only. Payloads are decoded as
    UTF-8, replacing invalid bytes. Duplicate records are preserved, and the result is empty if
    there are no archives.
    """
    records = stage(read_warc(spark, path))

    def select_records(record_type: str, original_id_column: str) -> DataFrame:
        join_key = F.struct(
            F.col(original_id_column).alias("page_id"), "payload_digest"
        )
        return records.filter(F.col("record_type") == record_type).withColumn(
            "original", join_key
        )

    html = F.make_valid_utf8(F.col("payload").cast("string"))
    responses = select_records("response", "page_id").withColumn("html", html)
    revisits = select_records("revisit", "refers_to")
    reference_counts = (
        revisits.filter(F.isnotnull("payload_digest")).groupBy("original").count()
    )
    originals = (
        LookupTable(reference_counts.withColumn(DEMAND_COLUMN, F.lit(1)), "original")
        .join(responses, "inner")
        .groupBy("original")
        .agg(F.min("html").alias("html"), F.max("count").alias(DEMAND_COLUMN))
    )
    resolved_revisits = LookupTable(originals, "original").join(revisits)
    return responses.unionByName(resolved_revisits).select("page_id", "url", "html")


def _write_archive(pages: Iterator[dict], stream: BinaryIO, warc_date: str) -> int:
    record_count = 0
    for record_count, page in enumerate(pages, 1):
        original = page["original"]
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": (
                f"<{uuid4().urn}>"
                if original
                else _make_response_id(page, page["sha1"])
            ),
            "WARC-Date": warc_date,
            "WARC-Target-URI": _escape_target_uri(page["url"]),
            "WARC-Payload-Digest": warc_records.format_digest(page["sha1"]),
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page["page_id"],
        }
        block = _HTTP_HEADER % len(page["payload"]) + warc_records.BLANK_LINE
        if original:
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _make_response_id(original, page["sha1"]),
                "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
                "WARC-Refers-To-Date": warc_date,
                "Refers-To-Page-ID": original["page_id"],
            }
        else:
            block += page["payload"]
        stream.write(warc_records.compress_record(fields, block))
    return record_count


def _make_response_id(page: dict, sha1: bytes) -> str:
    """Build a deterministic record ID, so tasks writing revisits can derive it independently."""
    name = f"{page['url']} {page['page_id']} {sha1.hex()}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _escape_target_uri(url: str | None) -> str | None:
    return url and _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def _read_archive(stream: BinaryIO, archive: dict) -> Iterator[dict]:
    records = warc_records.read_records(stream)
    try:
        for batch in batch_by_size(records, _estimate_record_bytes, _BATCH_BYTES):
            rows = [_record_to_row(record, archive["path"]) for record in batch]
            yield {name: [row[name] for row in rows] for name in rows[0]}
    except CorruptArchiveError as error:
        raise CorruptArchiveError(f"{archive['path']}: {error}") from error


def _estimate_record_bytes(record: WarcRecord) -> int:
    return len(record.block) + _RECORD_OVERHEAD_BYTES


def _record_to_row(record: WarcRecord, archive: str) -> dict:
    fields, payload = record.fields, record.payload
    payload_bytes = len(payload)
    digest = fields.get("warc-payload-digest")
    if fields.get("warc-type") == "revisit":
        length_match = _HTTP_LENGTH.search(record.block)
        payload_bytes = int(length_match[1]) if length_match else None
    return {
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "payload_bytes": payload_bytes,
        "payload_digest": digest and warc_records.parse_digest(digest)[1].hex(),
        "payload": payload,
        "archive": archive,
        "offset": record.offset,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
