"""Tests for WARC round trips, revisit records and corruption handling. All data is synthetic."""

import gzip
import io
import random
from hashlib import sha1, sha256

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    PAGES_SCHEMA,
    prose,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tidelog.llm import queries
from tidelog.llm.warc import read_pages, read_warc, write_warc
from tidelog.llm.warc_records import CorruptArchiveError, compress_record, read_records

GZIP_MEMBER = compress_record({"WARC-Type": "resource"}, b"hello")


def make_modified_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(GZIP_MEMBER).replace(old, new))


def test_records_are_framed_by_content_length_only():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        GZIP_MEMBER,
        random.Random(0).randbytes(100_000),
        bytes(10**6),
    ]
    members = [compress_record({}, block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [record.block for record in records] == blocks
    assert [record.offset for record in records] == [
        len(b"".join(members[:n])) for n in range(5)
    ]


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        pytest.param(GZIP_MEMBER[:-5], "cut off", id="truncated"),
        pytest.param(
            GZIP_MEMBER[:-8] + bytes(8), "incorrect data check", id="checksum"
        ),
        pytest.param(
            make_modified_member(b"hello", b"jello"), "block-digest", id="block"
        ),
        pytest.param(
            make_modified_member(
                b"Type: resource", b"Payload-Digest: sha1:" + b"A" * 32
            ),
            "payload-digest",
            id="payload",
        ),
        pytest.param(
            make_modified_member(b"Length: 5", b"Length: 4"),
            "Content-Length says",
            id="short",
        ),
        pytest.param(
            make_modified_member(b"Length: 5", b"Length: 6"),
            "Content-Length says",
            id="long",
        ),
        pytest.param(
            make_modified_member(b"WARC/1.1", b"HTTP/1.1"), "version", id="version"
        ),
    ],
)
def test_corruption_is_reported_with_offset(damaged, complaint):
    with pytest.raises(
        CorruptArchiveError, match=f"offset {len(GZIP_MEMBER)}: .*{complaint}"
    ):
        list(read_records(io.BytesIO(GZIP_MEMBER + damaged)))


def test_large_duplicates_become_revisits_of_max_page_id(
    spark, tmp_path, salted_lookups
):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = prose(1, 200_000)
    responses = [
        (9, large_html),
        (9, large_html),
        (4, small_html),
        (5, small_html),
        (6, None),
        (7, ""),
        (None, long_html),
    ]
    revisits = [(1, large_html), (-2, large_html), (None, large_html)]
    pages = [
        (n, n and f"http://example.org/{n} \r\n", page)
        for n, page in responses + revisits
    ]
    write_warc(
        with_conflicting_columns(table(spark, pages, PAGES_SCHEMA)), str(tmp_path)
    )

    def make_expected_row(page_id, page, refers_to):
        payload = (page or "").encode()
        url = page_id and f"http://example.org/{page_id}%20%0D%0A"
        record_type, stored_payload = (
            ("revisit", b"") if refers_to else ("response", payload)
        )
        return (
            page_id,
            url,
            record_type,
            refers_to,
            len(payload),
            sha1(payload).hexdigest(),
            stored_payload,
        )

    expected = [make_expected_row(*page, None) for page in responses] + [
        make_expected_row(*page, 9) for page in revisits
    ]
    assert_same_rows(
        read_warc(spark, str(tmp_path)).drop("record_id", "archive", "offset"), expected
    )
    archives = (io.BytesIO(file.read_bytes()) for file in tmp_path.glob("*.warc.gz"))
    headers = [
        record.fields for archive in archives for record in read_records(archive)
    ]
    referenced_ids = {
        fields["warc-refers-to"]
        for fields in headers
        if fields["warc-type"] == "revisit"
    }
    assert referenced_ids == {
        fields["warc-record-id"] for fields in headers if fields.get("page-id") == "9"
    }


def test_reads_third_party_archives(spark, tmp_path):
    header = "WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:x\r\n"
    header += "content-length: 2\r\n"
    record = f"{header}WARC-Block-Digest: sha256:{sha256(b'hi').hexdigest()}\r\n\r\nhi\r\n\r\n"
    (tmp_path / "a crawl.warc.gz").write_bytes(gzip.compress(record.encode()) * 2)
    records = read_warc(spark, str(tmp_path)).select("page_id", "url", "payload")
    assert_same_rows(records, [(None, "urn:x", b"hi")] * 2)


def test_read_pages_resolves_revisit_payloads(spark, tmp_path, salted_lookups):
    large_html, other_html = "é" * 500, prose(1, 400)
    rows = [
        (9, large_html),
        (9, large_html),
        (1, large_html),
        (2, large_html),
        (None, large_html),
        (3, other_html),
        (4, other_html),
    ]
    pages = [(n, n and f"urn:{n}", page) for n, page in [*rows, (5, ""), (6, None)]]
    write_warc(table(spark, pages, PAGES_SCHEMA), str(tmp_path))
    expected = [(n, url, page or "") for n, url, page in pages]
    assert_same_rows(read_pages(spark, str(tmp_path)), expected)


def test_third_party_revisits_are_resolved_by_payload_digest(spark, tmp_path):
    def make_record(record_type, url, payload):
        digest = f"sha1:{sha1(payload).hexdigest()}"
        fields = {
            "WARC-Type": record_type,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": digest,
        }
        return compress_record(fields, b"" if record_type == "revisit" else payload)

    records = [
        make_record("request", "urn:a", b"GET"),
        make_record("response", "urn:a", b"hi\xff"),
        make_record("revisit", "urn:b", b"hi\xff"),
        make_record("revisit", "urn:c", b"in another crawl"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    expected = [
        (None, "urn:a", "hi\ufffd"),
        (None, "urn:b", "hi\ufffd"),
        (None, "urn:c", None),
    ]
    assert_same_rows(read_pages(spark, str(tmp_path)), expected)


def test_handles_empty_input(spark, tmp_path):
    write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []
    assert read_pages(spark, str(tmp_path)).collect() == []


def test_query_on_sample_data(spark, small_data):
    pages = [
        (n, page.encode())
        for n, page in read_sample_rows(small_data, "pages", "page_id", "html")
    ]
    max_id_by_payload = {
        payload: n for n, payload in sorted(pages) if len(payload) >= 1_000
    }
    expected = [
        (n, len(payload), sha1(payload).hexdigest())
        + (
            ("response", None)
            if max_id_by_payload.get(payload, n) == n
            else ("revisit", max_id_by_payload[payload])
        )
        for n, payload in pages
    ]
    assert_same_rows(queries.warc_round_trip(spark, small_data), expected)
