"""Tests for WARC I/O. All pages and archives, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterloom.llm import warc
from tests.llm.corpora import generate_text, table

CAPTURED_AT = datetime(2026, 3, 1, 12, 30)
LONG_HTML = generate_text(1, 30_000) + "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n😀"
PAGES = [
    (1, "http://example.com/a", "é" * 500),
    (7, "http://example.com/b", "é" * 500),
    (3, None, "é" * 500),
    (4, "http://example.com/a b\r\nWARC-Type: revisit", "x" * 999),
    (5, "", "x" * 999),
    (6, "http://example.com/温度", None),
    (8, "http://example.com/empty", ""),
    (9, "http://example.com/long", LONG_HTML),
    (-2, "http://example.com/long-again", LONG_HTML),
    *((100 + i, f"http://example.com/{i}", "busy " * 300) for i in range(300)),
]


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def paths(spark, *files):
    return spark.createDataFrame([(str(file),) for file in files], "path string")


def test_chunks_have_running_digests_and_round_trip(spark, tmp_path):
    chunks_df = warc.pages_to_chunks(
        make_pages_df(spark, PAGES[:9]), CAPTURED_AT, chunk_bytes=777
    )
    archives_df = warc.write_archives(
        chunks_df, str(tmp_path / "first"), archive_bytes=1
    )
    assert [row["items"] for row in archives_df.collect()] == [1] * 9
    reloaded_df = warc.read_chunks(archives_df, chunk_bytes=10_000)
    records = {row.page_id: row for row in warc.list_records(reloaded_df).collect()}

    payload = b""
    for chunk_no, chunk in enumerate(
        reloaded_df.filter(reloaded_df.record_id == records[9].record_id).collect()
    ):
        payload += chunk.data
        assert len(chunk.data) <= 10_000 and chunk.chunk_no == chunk_no
        assert chunk.bytes_so_far == len(payload)
        assert chunk.sha1_so_far == hashlib.sha1(payload).hexdigest()
    assert payload.decode() == LONG_HTML
    revisit = reloaded_df.filter(reloaded_df.record_id == records[-2].record_id).first()
    assert (
        f"WARC-Refers-To: {records[9].record_id}\r\n" in revisit.warc_head
        and not revisit.data
    )
    assert records[4].url == "http://example.com/a%20b%0D%0AWARC-Type:%20revisit"
    assert records[3].url == records[5].url == "about:blank"

    def read_archive_contents(dir_name: str) -> list[bytes]:
        return sorted(
            gzip.decompress(f.read_bytes())
            for f in tmp_path.glob(f"{dir_name}/*.warc.gz")
        )

    warc.write_archives(reloaded_df, str(tmp_path / "second"))
    assert read_archive_contents("first") == read_archive_contents("second")
    for record in read_archive_contents("first"):
        header, _, block = record.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2026-03-01T12:30:00Z" in header
        )
        assert (
            header.endswith(b"Content-Length: %d" % (len(block) - 4))
            and block[-4:] == b"\r\n\r\n"
        )


def test_corrupt_archive_does_not_block_reading_other_archives(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    )
    files = {
        "plain.warc": record * 2,
        "short.warc": record + record[:-6],
        "short.warc.gz": gzip.compress(record)[:30],
        "junk.warc.gz": b"not gzip at all",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    chunks_df = warc.read_chunks(paths(spark, *tmp_path.iterdir()))
    actual = Counter(
        (row.path.rpartition("/")[2], row.data) for row in chunks_df.collect()
    )
    assert actual == {
        ("plain.warc", b"hello"): 2,
        ("short.warc", b"hello"): 1,
        **{(name, None): 1 for name in list(files)[1:]},
    }
    with pytest.raises(Exception, match=r"\.warc"):
        warc.list_records(chunks_df).collect()


def test_handles_null_ids_and_duplicate_rows(spark, tmp_path):
    rows = [
        (None, None, "a" * 1000),
        *[(2, "u", "a" * 1000)] * 2,
        *[(None, "u", "b" * 1000)] * 2,
    ]
    archives_df = warc.write_archives(
        warc.pages_to_chunks(make_pages_df(spark, rows), CAPTURED_AT), str(tmp_path)
    )
    records_df = warc.list_records(warc.read_chunks(archives_df))
    assert Counter(
        records_df.select("page_id", "record_type", "refers_to").collect()
    ) == {
        (None, "revisit", 2): 1,
        (2, "response", None): 2,
        (None, "response", None): 2,
    }


def test_rejects_record_with_missing_chunk(spark, tmp_path):
    chunks_df = warc.pages_to_chunks(
        make_pages_df(spark, PAGES[:1]), CAPTURED_AT, chunk_bytes=100
    )
    with pytest.raises(Exception, match="out of order"):
        warc.write_archives(chunks_df.filter("chunk_no != 3"), str(tmp_path))


def test_empty_input_produces_no_records(spark, tmp_path):
    archives_df = warc.write_archives(
        warc.pages_to_chunks(make_pages_df(spark, []), CAPTURED_AT), str(tmp_path)
    )
    assert warc.list_records(warc.read_chunks(archives_df)).isEmpty()
