"""Tests for reading and writing WARC archives. All pages and archives are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
import tracemalloc
from datetime import UTC, datetime
from types import SimpleNamespace

import pyarrow as pa
import pytest

from porchlight.errors import ConfigurationError, SchemaError
from porchlight.llm import queries, warc, warc_format
from tests.llm.brute_force import sha256
from tests.llm.corpora import create_df
from tests.support import collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
LONG_HTML = "<p>é\r\n\r\nWARC/1.1\r\n😀</p>" * 40


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    payloads = {
        9: LONG_HTML,
        4: LONG_HTML,
        7: LONG_HTML,
        1: "é" * 50,
        2: "é" * 50,
        5: "x" * 99,
        6: "x" * 99,
        3: None,
        8: "y" * 128,
    }
    urls = {4: "http://host.example/a b\r\nWARC-Type: forged", 3: None}
    pages = [
        (page_id, urls.get(page_id, "http://host.example/"), html)
        for page_id, html in payloads.items()
    ]
    output_dir = str(tmp_path / "crawl [1] %41")
    archives_df = warc.write_archives(
        create_df(spark, pages, PAGE_SCHEMA).coalesce(2),
        output_dir,
        chunk_bytes=50,
        archive_bytes=600,
    )
    assert archives_df.count() > 2
    assert sum(row.records for row in archives_df.collect()) == len(pages)

    chunks_df = warc.read_chunks(spark, output_dir, chunk_bytes=64)
    revisits = {9: 4, 7: 4, 2: 1}
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )
    record_types = {
        page_id: "revisit" if page_id in revisits else "response"
        for page_id in payloads
    }
    assert collect_sorted_rows(warc.summarize_records(chunks_df), *columns) == [
        (
            page_id,
            len((html or "").encode()),
            sha256(html),
            record_types[page_id],
            revisits.get(page_id),
            True,
        )
        for page_id, html in sorted(payloads.items())
    ]

    reassembled = b""
    for chunk_no, chunk in enumerate(
        chunks_df.filter("page_id = 4").orderBy("chunk_no").collect()
    ):
        reassembled += chunk.data
        assert len(chunk.data) <= 64
        assert (chunk.chunk_no, chunk.digest_so_far) == (
            chunk_no,
            hashlib.sha256(reassembled).hexdigest(),
        )
        assert chunk.url == "http://host.example/a%20b%0D%0AWARC-Type:%20forged"
    assert reassembled == LONG_HTML.encode()


def test_write_archives_follows_warc_spec_and_rejects_non_empty_directory(
    spark, tmp_path
):
    pages_df = create_df(spark, [(1, "http://host.example/", "hé")], PAGE_SCHEMA)
    warc.write_archives(pages_df, str(tmp_path), datetime(2026, 1, 2, tzinfo=UTC))
    (archive,) = tmp_path.iterdir()
    header, _, block = gzip.decompress(archive.read_bytes()).partition(b"\r\n\r\n")
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"\r\nWARC-Date: 2026-01-02T00:00:00Z\r\n" in header
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        "\r\n\r\nhé\r\n\r\n".encode()
    )
    with pytest.raises(ConfigurationError, match="not empty"):
        warc.write_archives(pages_df, str(tmp_path))


def test_task_retries_write_each_record_exactly_once(spark, tmp_path, monkeypatch):
    pages_df = create_df(
        spark, [(page_id, None, f"page {page_id}") for page_id in range(6)], PAGE_SCHEMA
    )
    batches = (
        warc._split_into_chunks(
            warc._build_records(pages_df, datetime.now(UTC), 100), 4
        )
        .toArrow()
        .to_batches(1)
    )
    monkeypatch.setattr(
        warc.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )

    def yield_batches_then_fail():
        yield from batches[:7]
        raise ConnectionError

    with pytest.raises(ConnectionError):
        list(warc._write(yield_batches_then_fail(), f"file:{tmp_path}", 600))
    # This attempt finishes but is never committed. It splits the same records into more archives than the retry.
    uncommitted = list(warc._write(iter(batches), f"file:{tmp_path}", 1))
    committed = list(warc._write(iter(batches), f"file:{tmp_path}", 600))
    assert len(uncommitted) > len(committed)
    for staged_archive in committed * 2:
        warc._publish(pa.record_batch(staged_archive))
    assert collect_sorted_rows(warc.read_chunks(spark, str(tmp_path)), "data") == [
        (b"page %d" % page_id,) for page_id in range(6)
    ]


def test_reads_records_from_third_party_writers():
    archive = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n  file:a\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    chunks = list(warc_format.read_chunks(io.BytesIO(archive * 2), 2))
    assert [(chunk["data"], chunk["is_last"]) for chunk in chunks] == [
        (b"ab", False),
        (b"c", True),
    ] * 2
    assert {(chunk["record_type"], chunk["url"]) for chunk in chunks} == {
        ("resource", "file:a")
    }


@pytest.mark.parametrize(
    "damaged",
    [b"junk\r\n", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"],
)
def test_corrupt_archive_raises_schema_error(damaged):
    with pytest.raises(SchemaError):
        list(warc_format.read_chunks(io.BytesIO(damaged), 64))


def test_large_record_round_trips_with_bounded_memory():
    archive = io.BytesIO()
    chunk_data = b"x" * 2**16
    num_chunks = 512
    record = dict.fromkeys(warc_format.FIELDS) | {
        "record_type": "response",
        "payload_bytes": num_chunks * len(chunk_data),
    }
    tracemalloc.start()
    writer = warc_format.RecordWriter(archive)
    for chunk_no in range(num_chunks):
        writer.write(
            record
            | {
                "chunk_no": chunk_no,
                "is_last": chunk_no == num_chunks - 1,
                "data": chunk_data,
            }
        )
    archive.seek(0)
    bytes_read = max(
        chunk["bytes_so_far"]
        for chunk in warc_format.read_chunks(gzip.open(archive), len(chunk_data))
    )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == num_chunks * len(chunk_data) > 16 * peak_memory


def test_reported_revisits_match_brute_force_payload_comparison(spark, tmp_path):
    rng = random.Random(1)
    payloads = [
        None,
        *(char * length for char in "aé" for length in (49, 50, 99, 100, 300)),
    ]
    pages = {
        page_id: rng.choice([rng.choice(payloads), f"{page_id}" * 60])
        for page_id in rng.sample(range(-999, 999), 200)
    }
    create_df(
        spark, [(page_id, None, html) for page_id, html in pages.items()], PAGE_SCHEMA
    ).write.parquet(f"{tmp_path}/pages.parquet")

    def classify_page(page_id):
        original_id = min(
            other_id for other_id in pages if pages[other_id] == pages[page_id]
        )
        return (
            ("revisit", original_id)
            if original_id < page_id and len((pages[page_id] or "").encode()) >= 100
            else ("response", None)
        )

    actual = collect_sorted_rows(
        queries.warc_round_trip(spark, str(tmp_path)),
        "page_id",
        "record_type",
        "refers_to",
    )
    assert actual == [(page_id, *classify_page(page_id)) for page_id in sorted(pages)]
