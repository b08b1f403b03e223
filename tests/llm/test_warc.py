"""Test WARC round trips, the on-disk format and reading of third-party archives.

The pages are synthetic, and some archives are deliberately corrupted.
"""

import gzip
import hashlib
import io
import tracemalloc
from base64 import b32encode
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from paysieve.llm import queries
from paysieve.llm.corpus import read_table
from paysieve.llm.warc import ArchiveSettings, archive_pages, list_records, read_chunks
from paysieve.llm.warc_format import gzip_records, parse_chunks
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import with_task_failure, create_df, collect_tuples

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
EXTERNAL_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\nX-Note: one\r\n two\r\n"
    b"content-length: 3\r\n\r\nabc\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:b>\r\n"
    b"WARC-Payload-Digest: sha1:WRONG\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
)


def pages(spark, rows: list[tuple]):
    return create_df(spark, [dict(zip(PAGE_SCHEMA, row)) for row in rows], PAGE_SCHEMA)


def compute_size_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), hashlib.sha1(payload).hexdigest()


def test_stored_pages_round_trip(spark, history_dir):
    source_rows = collect_tuples(
        read_table(spark, history_dir, "pages"), "page_id", "html"
    )
    index_rows = collect_tuples(
        queries.archived_pages(spark, history_dir), *INDEX_COLUMNS[:3], "intact"
    )
    assert index_rows == [
        (page_id, *compute_size_and_digest(html), True) for page_id, html in source_rows
    ]


def test_large_payloads_are_deduplicated(spark, tmp_path):
    large, small = "é" * 500, "x" * 999
    rows = [
        (None, None, large),
        (1, "u", large),
        (2, "u", small),
        (3, "u", small),
        (4, None, None),
    ]
    rows += [
        (5, "u", ""),
        (6, "u", large),
        (6, "u", large),
        (9, "u", large),
        (9, "u", large),
    ]
    archive_dir = f"{tmp_path}/an archive 100%"
    archive_pages(with_conflicting_columns(pages(spark, rows)), archive_dir)
    assert collect_tuples(
        list_records(read_chunks(spark, archive_dir)), *INDEX_COLUMNS
    ) == [
        (
            n,
            *compute_size_and_digest(html),
            *(("revisit", 9) if html == large and n != 9 else ("response", None)),
        )
        for n, _, html in rows
    ]


def test_payloads_are_read_in_chunks_with_running_digests(spark, tmp_path):
    htmls = ["", "é" * 50, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"]
    htmls.append(generate_text(30_000, lang="ру"))
    rows = [
        (n, "http://example.org/a b\r\nWARC-Type: x", html)
        for n, html in enumerate(htmls)
    ]
    settings = ArchiveSettings(chunk_bytes=333, file_bytes=1)
    archive_pages(pages(spark, rows).coalesce(1), f"{tmp_path}/out", settings)
    assert len(list(tmp_path.glob("out/*.warc.gz"))) == len(htmls)

    payloads = defaultdict(bytes)
    chunks = read_chunks(spark, f"{tmp_path}/out", chunk_bytes=100)
    columns = ("record_id", "chunk_no", "data", "bytes_so_far", "sha1_so_far")
    for record_id, chunk_no, data, size, digest in collect_tuples(chunks, *columns):
        assert len(payloads[record_id]) == 100 * chunk_no
        payloads[record_id] += data
        assert (size, digest) == (
            len(payloads[record_id]),
            hashlib.sha1(payloads[record_id]).hexdigest(),
        )
    assert sorted(payloads.values()) == sorted(html.encode() for html in htmls)
    expected_records = {("http://example.org/a%20b%0D%0AWARC-Type:%20x", "response")}
    assert (
        set(collect_tuples(list_records(chunks), "url", "record_type"))
        == expected_records
    )


def test_output_conforms_to_warc_format(spark, tmp_path):
    page = pages(spark, [(7, "http://example.org/", "<p>é")])
    archive_pages(page, f"{tmp_path}/out", captured_at=datetime(2024, 3, 1, 9))
    (file,) = (tmp_path / "out").iterdir()
    header, _, body = gzip.decompress(file.read_bytes()).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    digest = b32encode(hashlib.sha1("<p>é".encode()).digest()).decode()
    assert version == "WARC/1.1"
    assert fields["WARC-Date"] == "2024-03-01T09:00:00Z"
    assert fields["WARC-Payload-Digest"] == f"sha1:{digest}"
    assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    assert (
        body.startswith(b"HTTP/1.1 200 OK\r\n") and "\r\n\r\n<p>é\r\n".encode() in body
    )


def test_reads_external_archives_and_reports_corruption(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(EXTERNAL_WARC)
    chunks = read_chunks(spark, str(tmp_path))
    actual = collect_tuples(chunks, "data", "intact", F.col("headers")["x-note"])
    assert actual == [(b"abc", None, "one two"), (b"hi", False, None)]

    (tmp_path / "short.warc.gz").write_bytes(gzip.compress(EXTERNAL_WARC[:-5]))
    with pytest.raises(
        Exception, match="short.warc.gz is damaged: record <urn:b> is cut short"
    ):
        read_chunks(spark, str(tmp_path)).collect()


def test_large_record_round_trips_with_bounded_memory():
    num_chunks, data = 1_000, bytes(1 << 16)
    header = f"WARC/1.1\r\nContent-Length: {num_chunks * len(data)}\r\n\r\n".encode()
    chunks = (
        {
            "chunk_no": n,
            "is_last": n == num_chunks - 1,
            "head": None if n else header,
            "data": data,
        }
        for n in range(num_chunks)
    )
    tracemalloc.start()
    compressed = b"".join(block for block, _ in gzip_records(chunks, level=6))
    stream = gzip.open(io.BytesIO(compressed))
    sizes = [chunk["bytes_so_far"] for chunk in parse_chunks(stream, len(data))]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes[-1] == num_chunks * len(data) > 30 * peak


def test_archive_write_is_atomic(spark, tmp_path):
    with pytest.raises(Exception, match="planned failure"):
        archive_pages(
            with_task_failure(pages(spark, [(1, "u", "h")])), f"{tmp_path}/out"
        )
    assert list(tmp_path.iterdir()) == []

    archive_pages(pages(spark, []), f"{tmp_path}/out")
    assert list_records(read_chunks(spark, f"{tmp_path}/out")).collect() == []
    with pytest.raises(FileExistsError):
        archive_pages(pages(spark, []), f"{tmp_path}/out")
