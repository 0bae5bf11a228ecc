from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from meterloom.llm import queries
from meterloom.llm.corpus import read_table
from meterloom.llm.minhash import (
    CirculantMinHash,
    MinHashSettings,
    select_prefix_shingles,
    compute_shingle_set,
)
from meterloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.builders import configured
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
)


def find_pairs_brute_force(rows: list[tuple]) -> list[tuple]:
    """Compute the expected duplicate groups from the exact Jaccard similarity of all pairs."""
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if (
            set_a
            and component_ids[a] != component_ids[b]
            and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b)
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return sorted(
        (i, len(shingle_sets[i]), component_ids[i], i == component_ids[i])
        for i in shingle_sets
    )


def test_signature_matches_reference_implementation():
    settings = MinHashSettings(universe_bits=14)
    minhash = CirculantMinHash(settings)
    shingles = compute_shingle_set(generate_text(1, 1500).encode(), settings)
    initial_permutation, circulant_permutation = minhash.permutations()
    positions = initial_permutation[shingles % 2**14]
    expected = [
        np.roll(circulant_permutation, -shift)[positions].min() for shift in range(160)
    ]
    assert minhash.signature(shingles).tolist() == expected


def test_pairs_at_similarity_threshold_share_lsh_band():
    minhash = CirculantMinHash(MinHashSettings())
    rng = np.random.default_rng(1)
    band_matches = []
    for size in [4, 8, 80, 800] * 250:
        union = rng.integers(0, 2**64, size, np.uint64)
        band_matches.append(
            minhash.band_keys(union) == minhash.band_keys(union[size // 4 :])
        )
    assert np.any(band_matches, axis=1).all()
    assert np.mean(band_matches) == pytest.approx(0.75**4, abs=0.01)


def test_similar_sets_share_prefix_shingle_when_all_common_shingles_are_frequent():
    frequencies = np.r_[np.full(100, 9.0), np.zeros(200)]
    for num_common in range(3, 60):
        for num_unique in range(num_common // 3 + 1):
            set_a = np.r_[:num_common, 100 : 100 + num_unique].astype(np.uint64)
            set_b = np.r_[:num_common, 200 : 200 + num_common // 3 - num_unique].astype(
                np.uint64
            )
            min_size = min(len(set_a), len(set_b))
            prefixes = [
                set(select_prefix_shingles(s, frequencies, min_size, 75))
                for s in (set_a, set_b)
            ]
            assert prefixes[0] & prefixes[1]


def test_handles_threshold_boundary_transitive_matches_and_short_texts(spark):
    words = generate_text(1, 104).split()
    long_text = generate_text(2, 40_000)
    rows = [(1, " ".join(words)), (2, " ".join(words[:79])), (3, " ".join(words[26:]))]
    rows += enumerate(["Two  WORDS", "two\nwords", "É", "é", "", "", None], 4)
    rows += [
        (11, long_text),
        (12, replace_words(long_text, 39_000)),
        (13, long_text[:140_000] + generate_text(3, 20_000)),
    ]
    chain_words = generate_text(4, 400).split()
    rows += [
        (50 - step, " ".join(chain_words[10 * step :][:100])) for step in range(12)
    ]
    actual = sorted(find_near_duplicates(make_documents_df(spark, rows)).collect())
    assert actual == find_pairs_brute_force(rows)
    assert [row.component_id for row in actual[:13]] == [
        1,
        1,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
        11,
        13,
    ]


def test_deduplicates_edge_case_rows(spark):
    documents_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (20, generate_text(3, 20)),
            (21, generate_text(4, 25)),
            (22, generate_text(1, 30)),
        ],
    )
    actual = find_near_duplicates(documents_df).collect()
    assert len(actual) == len(EDGE_CASE_ROWS) + 3
    assert {(row.doc_id, row.component_id) for row in actual if not row.kept} == {
        (20, 6),
        (21, 6),
    }
    assert [row.component_id for row in actual if row.doc_id is None] == [None, None]

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    ids = [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()]
    assert ids == [None, None, -7, 1, 2, 3, 4, 5, 6, 8, 22, 2**62]


def test_id_bitmap_false_positives_do_not_drop_extra_rows(spark):
    rows = [(i, generate_text(i if i % 8 else i + 1, 30)) for i in range(200)]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "96"}):
        actual = (
            drop_near_duplicates(make_documents_df(spark, rows + rows[:20]))
            .select("doc_id")
            .collect()
        )
    assert sorted(actual) == [
        (i,) for i, *_, is_kept in find_pairs_brute_force(rows) if is_kept
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, small_exports):
    rows = (
        read_table(spark, small_exports, "documents").select("doc_id", "text").collect()
    )
    assert sorted(
        queries.duplicate_groups(spark, small_exports).collect()
    ) == find_pairs_brute_force(rows)
