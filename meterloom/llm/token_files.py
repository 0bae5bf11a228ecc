"""Read and write Simple-8b token id files with random access by document.

A file consists of little-endian 64-bit words:

    header: magic number
    data: the documents' concatenated token ids, encoded in blocks
    block table: each block's end offset, in words and in ids
    document table: each document's doc_id and end offset, in ids
    trailer: counts of encoded words, blocks, documents and null doc_ids; magic number
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterloom.llm import simple8b
from meterloom.llm.corpus import select_id_and_text
from meterloom.llm.sharing import broadcast
from meterloom.llm.task_files import (
    open_file,
    read_manifest,
    repartition_by_file,
    write_files,
)
from meterloom.llm.tokenizing import ID_DTYPE, DocumentEncoder
from meterloom.llm.vectors import Batches

SUFFIX = ".s8b"
MAGIC = int.from_bytes(b"S8BIDS01", "little")
WORD_DTYPE = np.dtype("<i8")
TRAILER_WORDS = 5

# Approximate number of ids encoded or decoded per batch, which bounds task memory usage.
IDS_PER_BATCH = 2**20


@dataclass(frozen=True)
class FileLayout:
    """Block size and soft limits that trigger file rollover. Documents never span files."""

    block_ids: int = 512
    file_ids: int = 2**27
    file_documents: int = 2**21


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    layout: FileLayout = FileLayout(),
) -> DataFrame:
    """Tokenize each text in full, append `eos_id`, and write the ids in ascending `doc_id` order.

    A null or empty text produces only `eos_id`. Null doc_ids sort first. Rows with duplicate
    doc_ids are all written, ordered by a hash of their text. Empty input produces no token files.
    Returns the manifest, where `items` is the number of token ids in each file.
    """
    encoder = broadcast(documents.sparkSession, DocumentEncoder(tokenizer_file, eos_id))
    sort_keys = ("doc_id", F.xxhash64("text"))
    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return write_files(
        sorted_df,
        folder,
        SUFFIX,
        partial(_encode_documents, encoder),
        partial(_write_token_file, layout),
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens`, `ids`."""
    # This unpartitioned window only processes one row per file, not per document.
    preceding_files = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    files_df = read_manifest(spark, folder).select(
        "path",
        F.coalesce(F.sum("items").over(preceding_files), F.lit(0)).alias("start"),
    )
    return repartition_by_file(files_df).mapInArrow(
        _read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random-access reader for an open file. Document i spans `bounds[i]` to `bounds[i + 1]`."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer_offset = file.size() // WORD_DTYPE.itemsize - TRAILER_WORDS
        if (
            trailer_offset < 1
            or (trailer := self._read(trailer_offset, TRAILER_WORDS))[-1] != MAGIC
        ):
            raise ValueError("not a complete token file")
        num_words, num_blocks, num_docs, num_null_ids, _ = trailer.tolist()
        tables = self._read(1 + num_words, 2 * (num_blocks + num_docs)).reshape(-1, 2)
        self._block_words, self._block_ids = np.vstack(
            [[0, 0], tables[:num_blocks]]
        ).T.copy()
        self.doc_ids = pa.array(
            tables[num_blocks:, 0], mask=np.arange(num_docs) < num_null_ids
        )
        self.bounds = np.append(0, tables[num_blocks:, 1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`, reading only the blocks that contain them."""
        first_block = np.searchsorted(self._block_ids, start, "right") - 1
        block_slice = slice(first_block, np.searchsorted(self._block_ids, end) + 1)
        word_offsets = self._block_words[block_slice]
        id_offsets = self._block_ids[block_slice]
        words = self._read(
            1 + word_offsets[0], word_offsets[-1] - word_offsets[0]
        ).view("<u8")
        ids = simple8b.decode(words, np.diff(word_offsets), np.diff(id_offsets))
        return ids[start - id_offsets[0] : end - id_offsets[0]].astype(
            ID_DTYPE, copy=False
        )

    def _read(self, word_offset: int, num_words: int) -> np.ndarray:
        size = int(num_words) * WORD_DTYPE.itemsize
        offset = int(word_offset) * WORD_DTYPE.itemsize
        return np.frombuffer(self._file.read_at(size, offset), WORD_DTYPE)


def _encode_documents(encoder: Broadcast, batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(batch["doc_id"].to_pylist(), encoder.value.encode(batch["text"]))


def _write_token_file(
    layout: FileLayout, documents: Iterator[tuple], file: pa.NativeFile
) -> int:
    block_sizes, document_table = [], array("q")
    buffer, num_tokens, num_null_ids = bytearray(), 0, 0

    def write_words(words) -> None:
        file.write(np.asarray(words).astype(WORD_DTYPE).tobytes())

    def flush() -> None:
        ids = np.frombuffer(bytes(buffer), ID_DTYPE)
        ids_per_block = np.diff(
            np.arange(0, len(ids), layout.block_ids), append=len(ids)
        )
        words, words_per_block = simple8b.encode(ids, ids_per_block)
        write_words(words)
        block_sizes.append(np.column_stack([words_per_block, ids_per_block]))
        buffer.clear()

    write_words([MAGIC])
    for num_docs, (doc_id, ids) in enumerate(documents, 1):
        if len(buffer) >= IDS_PER_BATCH * ID_DTYPE.itemsize:
            flush()
        buffer += ids
        num_tokens += len(ids) // ID_DTYPE.itemsize
        num_null_ids += doc_id is None
        document_table.extend((doc_id or 0, num_tokens))
        if num_tokens >= layout.file_ids or num_docs >= layout.file_documents:
            break
    flush()
    block_table = np.concatenate(block_sizes).cumsum(axis=0)
    write_words(block_table)
    write_words(document_table)
    write_words(
        [
            block_table[-1, 0],
            len(block_table),
            len(document_table) // 2,
            num_null_ids,
            MAGIC,
        ]
    )
    return num_tokens


def _read_files(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
            with open_file(path) as file:
                yield from _read_documents(TokenFile(file), start)


def _read_documents(file: TokenFile, file_start: int) -> Iterator[pa.RecordBatch]:
    _, batch_starts = np.unique(file.bounds[:-1] // IDS_PER_BATCH, return_index=True)
    for start_doc, end_doc in zip(batch_starts, [*batch_starts[1:], len(file.doc_ids)]):
        bounds = file.bounds[start_doc : end_doc + 1]
        offsets = (bounds - bounds[0]) * ID_DTYPE.itemsize
        ids = file.ids(bounds[0], bounds[-1])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        values = pa.Array.from_buffers(pa.large_binary(), end_doc - start_doc, buffers)
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids[start_doc:end_doc],
                "start": file_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": values.cast(pa.binary()),
            }
        )
