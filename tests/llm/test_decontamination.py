from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from meterloom.llm import queries
from meterloom.llm.corpus import read_table
from meterloom.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from meterloom.llm.simhash import HammingIndex, iter_window_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
    table,
)


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def collect_pairs(matches_df) -> list[tuple]:
    return sorted(matches_df.select("doc_id", "item_id").collect())


@pytest.mark.parametrize("sizes", [[1, 2, 13, 255], [7, 300, 900]])
def test_window_fingerprints_match_bitwise_majority(sizes):
    hashes = np.random.default_rng(1).integers(0, 2**64, 700, np.uint64) | 1
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    for size, fingerprints in zip(sizes, iter_window_fingerprints(hashes, sizes)):
        majority_masks = (
            2 * bits[i : i + size].sum(axis=0) > size for i in range(701 - size)
        )
        expected = [
            sum(1 << bit for bit in np.flatnonzero(mask).tolist())
            for mask in majority_masks
        ]
        assert fingerprints.tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = random.Random(1)
    indexed_hashes = [rng.getrandbits(64) for _ in range(30)] * 2
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), i % 14)) for i in range(3000)
    )
    query_hashes = [rng.choice(indexed_hashes) ^ mask for mask in flip_masks]
    matches = HammingIndex(np.array(indexed_hashes, np.uint64), radius).search(
        np.array(query_hashes, np.uint64)
    )
    assert set(zip(*matches)) == {
        (i, j)
        for i, query_hash in enumerate(query_hashes)
        for j, indexed_hash in enumerate(indexed_hashes)
        if (query_hash ^ indexed_hash).bit_count() <= radius
    }


@pytest.mark.parametrize(
    "settings", [MatchSettings(), MatchSettings(index_entries=60_000)]
)
def test_finds_items_regardless_of_position_and_formatting(spark, settings):
    items = [
        generate_text(100 + i, num_words)
        for i, num_words in enumerate([14, 33, 59, 400])
    ]
    items.append("室内の温度と湿度を毎分記録する")
    rows = [
        (0, items[0]),
        (1, f"{generate_text(1, 50_000)} {items[1]}"),
        (
            2,
            f"{generate_text(2, 10)} «{items[2].upper().replace(' ', ',\n')}» {items[0]}. {items[0]}",
        ),
        (
            3,
            f"{generate_text(3, 20)} {replace_words(items[3], 50, 200)} {generate_text(4, 20)}",
        ),
        (4, "この装置は、室内の温度と湿度を毎分記録する。"),
        (5, f"{generate_text(5, 30)} {' '.join(items[1].split()[:16])}"),
        (6, f"{' '.join(items[1].split()[16:])} {generate_text(6, 30)}"),
        (7, " ".join(reversed(items[2].split()))),
    ]
    corpus_df = make_documents_df(spark, rows).coalesce(1)
    matches_df = find_contamination(
        corpus_df, make_benchmark_df(spark, enumerate(items)), settings
    )
    assert sorted(matches_df.collect()) == [
        (0, 0, 0, 14, 1),
        (1, 1, 50_000, 33, 1),
        (2, 0, 69, 14, 1),
        (2, 2, 10, 59, 1),
        (3, 3, 20, 400, pytest.approx(395 / 399, abs=0.001)),
        (4, 4, 5, 15, 1),
    ]
    clean_df = drop_contaminated(
        corpus_df, make_benchmark_df(spark, enumerate(items)), settings
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [5, 6, 7]


def test_recall_of_items_with_a_changed_word(spark):
    rng = random.Random(1)
    items = [generate_text(i, rng.randint(14, 59)) for i in range(200)]
    edited_items = (
        replace_words(item, rng.randrange(len(item.split()))) for item in items
    )
    rows = [
        (i, f"{generate_text(300 + i, 40)} {t} {generate_text(600 + i, 40)}")
        for i, t in enumerate(edited_items)
    ]
    matches = collect_pairs(
        find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, enumerate(items))
        )
    )
    assert all(doc_id == item_id for doc_id, item_id in matches)
    assert len(matches) >= 0.9 * len(items)


def test_search_beyond_radius_improves_recall_without_false_positives(spark):
    rng = random.Random(2)
    items = [generate_text(i, rng.randint(30, 59)) for i in range(200)]
    edited_items = (replace_words(item, *rng.sample(range(30), 3)) for item in items)
    rows = [
        (i, f"{generate_text(300 + i, 40)} {t} {generate_text(600 + i, 40)}")
        for i, t in enumerate(edited_items)
    ]
    input_dfs = make_documents_df(spark, rows), make_benchmark_df(
        spark, enumerate(items)
    )
    radius_matches = set(
        collect_pairs(find_contamination(*input_dfs, MatchSettings(reach=0)))
    )
    matches = set(collect_pairs(find_contamination(*input_dfs)))
    assert radius_matches < matches <= {(i, i) for i in range(len(items))}
    assert len(matches) >= 0.85 * len(items)


def test_downweights_shingles_shared_between_items(spark):
    benchmark_df = make_benchmark_df(
        spark, [(i, f"which of these is {name}") for i, name in enumerate("abc")]
    )
    settings = MatchSettings(similarity=0.1, size_step=3)
    matches_df = find_contamination(
        make_documents_df(spark, [(1, "which of these is z")]), benchmark_df, settings
    )
    expected = 3 * math.log(2) / (3 * math.log(2) + math.log(4))
    assert [row.similarity for row in matches_df.collect()] == pytest.approx(
        [expected] * 3
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, generate_text(1, 30)),
        *[(4, generate_text(2, 40))] * 2,
    ]
    corpus_df = make_documents_df(spark, EDGE_CASE_ROWS)
    matches = (
        find_contamination(corpus_df, make_benchmark_df(spark, items))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:2] for row in matches] == [(None, None), (5, 4), (5, 4)]
    clean_df = drop_contaminated(corpus_df, make_benchmark_df(spark, items))
    assert (clean_df.count(), clean_df.columns) == (
        len(EDGE_CASE_ROWS) - 3,
        corpus_df.columns,
    )
    assert find_contamination(corpus_df, make_benchmark_df(spark, [])).isEmpty()
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, items)
    ).isEmpty()


def test_finds_benchmark_leaks_in_sample_corpus(spark, exports):
    items = read_table(spark, exports, "benchmark").collect()
    rows = read_table(spark, exports, "documents").collect()
    expected = [
        (row.doc_id, item.item_id)
        for row in rows
        for item in items
        if item.text.casefold() in row.text.casefold()
    ]
    assert expected and collect_pairs(
        queries.benchmark_leaks(spark, exports)
    ) == sorted(expected)
