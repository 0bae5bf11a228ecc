from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.llm import queries
from meterloom.llm.corpus import read_table
from meterloom.llm.packing import (
    PackingSettings,
    Piece,
    assemble_sequences,
    find_best_fill_level,
    pack_documents,
    pack_online,
)
from meterloom.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE
from meterloom.llm.tokenizing import pack_ids, resolve_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_reference_token_ids,
    generate_text,
)


def get_validated_sequence_lengths(pieces) -> list[int]:
    """Assert that each sequence's pieces are contiguous and return the sorted sequence lengths."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    return sorted(sequence_lengths.values())


@given(st.lists(st.integers(0, 3), min_size=9, max_size=9), st.integers(1, 10))
def test_best_fill_level_minimizes_sum_of_squares(open_windows, size):
    counts = np.array([0, *open_windows, 0])

    def compute_sum_of_squares(level: int) -> int:
        updated_counts = counts.copy()
        updated_counts[level] -= 1
        updated_counts[level + size] += 1
        return (updated_counts[1:-1] ** 2).sum()

    candidate_levels = [
        level for level in range(10 - size, -1, -1) if level == 0 or counts[level]
    ]
    assert find_best_fill_level(counts, size) == min(
        candidate_levels, key=compute_sum_of_squares
    )


@given(
    st.lists(st.integers(1, 70), max_size=60), st.booleans(), st.sampled_from([3, 100])
)
@settings(deadline=None)
def test_each_token_is_packed_into_exactly_one_window(sizes, top_up, open_windows):
    documents = [
        Piece(i, size, 0, pack_ids(list(range(size)))) for i, size in enumerate(sizes)
    ]
    windows = list(
        pack_online(documents, PackingSettings(32, top_up, open_windows=open_windows))
    )
    pieces_by_doc = defaultdict(list)
    for piece in sorted(sum(windows, []), key=lambda piece: piece.start):
        assert piece.ids == pack_ids(list(range(piece.start, piece.start + len(piece))))
        pieces_by_doc[piece.doc_id].append(piece.ids)
    assert [b"".join(pieces_by_doc[piece.doc_id]) for piece in documents] == [
        piece.ids for piece in documents
    ]
    assert all(0 < sum(map(len, window)) <= 32 for window in windows)
    if not top_up:
        assert [len(pieces_by_doc[i]) for i in range(len(sizes))] == [
            -(-size // 32) for size in sizes
        ]
    elif open_windows == 100:
        assert len(windows) == -(-sum(sizes) // 32)


def test_packing_is_efficient_without_top_up():
    rng = random.Random(1)
    sizes = [int(rng.lognormvariate(6.3, 0.9)) + 1 for _ in range(10_000)]
    documents = (Piece(0, size, 0, bytes(4 * size)) for size in sizes)
    num_windows = sum(1 for _ in pack_online(documents, PackingSettings(top_up=False)))
    assert sum(sizes) > 0.985 * 2048 * num_windows


def test_packs_edge_case_rows_across_shards_regardless_of_input_order(spark):
    rows = EDGE_CASE_ROWS + [(100 + i, generate_text(i, i)) for i in range(100)]
    packing_settings = PackingSettings(window=128, shard_bytes=40_000)
    documents_df = make_documents_df(spark, rows)
    tokenizer_path = resolve_vocabulary_path(TOKENIZER_FILE)
    pieces = pack_documents(
        documents_df, tokenizer_path, EOS_TOKEN_ID, packing_settings
    ).collect()

    def explode_tokens(doc_id, doc_tokens, start, ids) -> list[tuple]:
        return [
            (doc_id, doc_tokens, *indexed_token)
            for indexed_token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        ]

    packed_tokens = Counter(
        t
        for p in pieces
        for t in explode_tokens(p.doc_id, p.doc_tokens, p.start, p.ids)
    )
    tokenized_rows = zip(rows, get_reference_token_ids(text for _, text in rows))
    assert packed_tokens == Counter(
        t
        for row, ids in tokenized_rows
        for t in explode_tokens(row[0], len(ids) // 4, 0, ids)
    )
    lengths = get_validated_sequence_lengths(pieces)
    shards = {piece.sequence_id >> 32 for piece in pieces}
    assert len(shards) > 8 and set(lengths[len(shards) :]) == {128}
    repartitioned_pieces = pack_documents(
        documents_df.repartition(5), tokenizer_path, EOS_TOKEN_ID, packing_settings
    ).collect()
    assert Counter(repartitioned_pieces) == Counter(pieces)
    assert pack_documents(
        make_documents_df(spark, []), tokenizer_path, EOS_TOKEN_ID
    ).isEmpty()


@pytest.mark.parametrize(
    "second, padded", [([3], [5, 6, 3] + [9] * 5), ([3, 4], [5, 6, 3, 4])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, second, padded):
    pieces_df = spark.createDataFrame(
        [(1, 2, len(second), pack_ids(second)), (1, 0, 2, pack_ids([5, 6]))],
        "sequence_id bigint, offset bigint, length bigint, ids binary",
    )
    actual = assemble_sequences(pieces_df, pad_id=9, window=8).collect()
    assert actual == [(1, 2 + len(second), [0, 2], pack_ids(padded))]


def test_sample_corpus_pieces_match_reference_token_ids(spark, small_exports):
    rows = read_table(spark, small_exports, "documents").collect()
    ids_by_doc = dict(
        zip(
            (row.doc_id for row in rows),
            get_reference_token_ids(row.text for row in rows),
        )
    )
    pieces = queries.packed_pieces(spark, small_exports).collect()
    for piece in pieces:
        token_bytes = ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_bytes[4 * piece.start :][: 4 * piece.length]
        )
        assert piece.doc_tokens == len(token_bytes) // 4
    lengths = get_validated_sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, ids_by_doc.values())) // 4 and set(
        lengths[1:]
    ) == {2048}
