"""Read and write web archives (WARC 1.1, one gzip member per record) as DataFrames of chunks.

A record is one or more consecutive rows that share a `record_id`, numbered by `chunk_no`. Each row
holds part of the payload in `data` and repeats the record's `warc_head` and `http_head`. The reader
and writer both stream these rows, so neither has to hold a full payload in memory.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import count
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterloom.execution import materialize
from meterloom.llm.expressions import bind
from meterloom.llm.task_files import (
    BUFFER_BYTES,
    open_file,
    repartition_by_file,
    write_files,
)
from meterloom.llm.vectors import Batches
from meterloom.operators.joins import join_groups

SUFFIX = ".warc.gz"
CHUNK_BYTES = 64 * 1024
ARCHIVE_BYTES = 1024**3
BATCH_BYTES = 4 * 1024**2
MAX_HEADER_BYTES = 16 * 1024**2
MIN_REVISIT_BYTES = 1000
GZIP_LEVEL = 3

# Values defined by the WARC standard, and our two extension fields.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: %d\r\n\r\n"
DEFAULT_TARGET_URI = "about:blank"

CHUNK_COLUMNS = (
    "record_id",
    "chunk_no",
    "last_chunk",
    "warc_head",
    "http_head",
    "data",
)
READ_CHUNKS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "last_chunk": pa.bool_(),
        "warc_head": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha1_so_far": pa.string(),
        "error": pa.string(),
    }
)


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert each page to a chunked WARC record whose payload is its UTF-8 encoded `html`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the highest `page_id`
    becomes the response record, and the rest become revisit records with no payload. Null ids rank
    lowest, and rows tied for the highest id all become responses with the same record id. Null html
    is treated as empty, a null or empty url becomes `about:blank`, and whitespace in a url is
    percent-encoded. `captured_at` must be in UTC.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # Deduplicate on SHA-256, since SHA-1 collisions can be crafted.
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    duplicates = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    # Small payloads are not deduplicated, so give them per-page join keys to avoid skew.
    page_key = F.xxhash64("page_id", "url").cast("string")
    join_key = F.when(
        F.length("payload") >= min_revisit_bytes, F.col("content")
    ).otherwise(page_key)
    hashed_pages = join_groups(
        hashed_pages.withColumn("key", join_key),
        duplicates.withColumnRenamed("content", "key"),
        "key",
        size="copies",
        spread_by="page_id",
        how="left",
    )

    refers_to = F.when(
        ~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")
    )
    stored_payload = F.when(refers_to.isNull(), F.col("payload")).otherwise(F.lit(b""))
    http_header = F.format_string(HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    fields = {
        "WARC-Type": F.when(refers_to.isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _target_uri(F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Profile": F.when(refers_to.isNotNull(), REVISIT_PROFILE),
        "WARC-Refers-To": F.when(refers_to.isNotNull(), _record_id(refers_to)),
        PAGE_ID: F.col("page_id"),
        REFERS_TO_PAGE_ID: refers_to,
        "Content-Type": F.lit(HTTP_RESPONSE_CONTENT_TYPE),
        "Content-Length": F.length(http_header) + F.length(stored_payload),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    records = hashed_pages.select(
        fields["WARC-Record-ID"].alias("record_id"),
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n")).alias(
            "warc_head"
        ),
        http_header.alias("http_head"),
        stored_payload.alias("stored"),
    )
    chunks = F.inline(bind(partial(_split_payload, chunk_bytes), F.col("stored")))
    return records.select("*", chunks).select(*CHUNK_COLUMNS)


def write_archives(
    chunks: DataFrame, output_dir: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Stream chunks into archives and return the manifest, where `items` is the record count.

    A record's chunks must be contiguous and in order. This holds for the output of
    `pages_to_chunks` and `read_chunks`, even after filtering by record. Empty input writes no
    archives.
    """
    write_fn = partial(_write_archive, archive_bytes)
    return write_files(
        chunks.select(*CHUNK_COLUMNS), output_dir, SUFFIX, _iter_rows, write_fn
    )


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives listed in the `path` column, gzipped or not, as chunks.

    `bytes_so_far` and `sha1_so_far` cover the payload up to the end of the chunk. An empty payload
    yields one empty chunk. The output for a corrupt archive ends with a row that has only `path`
    and `error`; the remaining archives are still read.
    """
    files = repartition_by_file(archives.select("path"))
    return files.mapInArrow(
        partial(_read_archives, chunk_bytes), from_arrow_schema(READ_CHUNKS_SCHEMA)
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record in the output of `read_chunks`, without a shuffle.

    The size and digest are computed from the bytes read. For a revisit record, they come from its
    headers and describe the referenced payload. A corrupt archive fails the query.
    """

    def get_header(name: str, headers: Column = F.col("warc_head")) -> Column:
        return F.nullif(
            F.regexp_extract(headers, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
        )

    def use_declared_if_revisit(column: str, declared: Column) -> Column:
        return F.when(get_header("WARC-Type") == "revisit", declared).otherwise(
            F.col(column)
        )

    read_error = F.raise_error(F.concat_ws(": ", "path", "error"))
    declared_bytes = get_header(
        "Content-Length", F.col("http_head").cast("string")
    ).try_cast("bigint")
    declared_digest = F.substring_index(get_header("WARC-Payload-Digest"), ":", -1)
    last_chunks = chunks.where(
        F.when(F.isnull("error"), F.col("last_chunk")).otherwise(read_error)
    )
    return last_chunks.select(
        "path",
        "record_id",
        get_header("WARC-Type").alias("record_type"),
        get_header("WARC-Target-URI").alias("url"),
        get_header(PAGE_ID).try_cast("bigint").alias("page_id"),
        get_header(REFERS_TO_PAGE_ID).try_cast("bigint").alias("refers_to"),
        (F.col("chunk_no") + 1).alias("n_chunks"),
        use_declared_if_revisit("bytes_so_far", declared_bytes).alias("payload_bytes"),
        use_declared_if_revisit("sha1_so_far", declared_digest).alias("payload_digest"),
    )


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from page id and content hash, so revisits can derive their target."""
    digest = F.md5(F.concat_ws(":", page_id.cast("string"), "content"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _target_uri(url: Column) -> Column:
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit(DEFAULT_TARGET_URI))


def _split_payload(chunk_bytes: int, payload: Column) -> Column:
    last_chunk_no = F.greatest(
        F.ceil(F.length(payload) / chunk_bytes) - 1, F.lit(0)
    ).cast("int")
    return F.transform(
        F.sequence(F.lit(0), last_chunk_no),
        lambda chunk_no: F.struct(
            chunk_no.alias("chunk_no"),
            (chunk_no == last_chunk_no).alias("last_chunk"),
            F.substring(payload, chunk_no * chunk_bytes + 1, chunk_bytes).alias("data"),
        ),
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[list]:
    return ([cell.as_py() for cell in row] for row in zip(*batch.columns))


def _write_archive(
    archive_bytes: int, chunks: Iterator[list], file: pa.NativeFile
) -> int:
    record_count, expected_chunk = 0, None
    for record_id, chunk_no, is_last_chunk, warc_header, http_header, data in chunks:
        if (record_id, chunk_no) != (expected_chunk or (record_id, 0)):
            raise ValueError(f"chunk {chunk_no} of record {record_id} is out of order")
        if chunk_no == 0:
            compressor = zlib.compressobj(GZIP_LEVEL, wbits=zlib.MAX_WBITS + 16)
            file.write(compressor.compress(warc_header.encode() + http_header))
        file.write(compressor.compress(data))
        expected_chunk = (record_id, chunk_no + 1)
        if is_last_chunk:
            file.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            record_count = record_count + 1
            expected_chunk = None
            if file.tell() >= archive_bytes:
                break
    if expected_chunk:
        raise ValueError(f"record {expected_chunk[0]} lacks its last chunk")
    return record_count


def _read_archives(chunk_bytes: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        for path in batch["path"].to_pylist():
            for row in _read_archive(path, chunk_bytes):
                rows.append(row | {"path": path})
                size += sum(
                    len(row.get(key, "")) for key in ("warc_head", "http_head", "data")
                )
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, READ_CHUNKS_SCHEMA)
                    rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, READ_CHUNKS_SCHEMA)


def _read_archive(path: str, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunks, then an error row if corrupt. I/O errors fail the task so it is retried."""
    with io.BufferedReader(open_file(path), BUFFER_BYTES) as file:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb") if path.endswith(".gz") else file
        )
        try:
            while header := _read_header(stream, MAX_HEADER_BYTES):
                if header.strip():
                    yield from _read_record(
                        stream, header.decode(errors="replace"), chunk_bytes
                    )
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            yield {"error": str(error)}


def _read_record(stream: BinaryIO, header: str, chunk_bytes: int) -> Iterator[dict]:
    fields = {
        name.lower(): value.strip()
        for name, value in re.findall(r"\n([\w-]+):(.*)", header)
    }
    if (
        not header.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"not the start of a record: {header[:40]!r}")
    block_bytes = int(fields["content-length"])
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header = _read_header(stream, min(block_bytes, MAX_HEADER_BYTES))
    record = {
        "record_id": fields.get("warc-record-id"),
        "warc_head": header,
        "http_head": http_header,
    }
    payload_bytes = block_bytes - len(http_header)
    bytes_read = 0
    digest = hashlib.sha1()
    for chunk_no in count():
        read_size = min(chunk_bytes, payload_bytes - bytes_read)
        if len(data := stream.read(read_size)) < read_size:
            raise EOFError(f"record {record['record_id']} is cut off")
        digest.update(data)
        bytes_read += read_size
        progress = {"bytes_so_far": bytes_read, "sha1_so_far": digest.hexdigest()}
        is_last_chunk = bytes_read == payload_bytes
        yield record | progress | {
            "chunk_no": chunk_no,
            "last_chunk": is_last_chunk,
            "data": data,
        }
        if is_last_chunk:
            return


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most `max_bytes`."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)
