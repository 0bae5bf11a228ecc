from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from meterloom.llm import queries
from meterloom.llm.corpus import read_table
from meterloom.llm.importance import (
    ImportanceModel,
    ImportanceSettings,
    fit_importance_model,
    hash_features,
    select_target_documents,
    resample,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text


def test_log_weights_match_target_to_raw_log_likelihood_ratios(spark):
    settings = ImportanceSettings(
        buckets=500, prior_features=10, standard_features=None
    )
    rows = [(i, generate_text(i, 30)) for i in range(20)]
    model = fit_importance_model(
        make_documents_df(spark, rows[:5]), make_documents_df(spark, rows), settings
    )
    doc_buckets = [(hash_features(text) % 500).tolist() for _, text in rows]
    raw_counts = Counter(sum(doc_buckets, []))
    target_counts = Counter(sum(doc_buckets[:5], []))

    def compute_log_ratio(bucket: int) -> float:
        raw_prob = (raw_counts[bucket] + 1) / (raw_counts.total() + 500)
        return math.log(
            (target_counts[bucket] + 10 * raw_prob)
            / (target_counts.total() + 10)
            / raw_prob
        )

    results = sorted(resample(make_documents_df(spark, rows), model, 0.25).collect())
    expected = [sum(map(compute_log_ratio, buckets)) for buckets in doc_buckets]
    assert [row.log_weight for row in results] == pytest.approx(expected)
    assert [row.doc_id for row in results if row.selected] == [0, 1, 2, 3, 4]


def test_normalizes_long_text_weights_to_standard_length():
    model = ImportanceModel(ImportanceSettings(standard_features=10), np.ones(8))
    assert [model.weigh(text) for text in ("", "Yes, so", "so " * 50)] == [
        (0, 0),
        (5, 5),
        (99, 10),
    ]


def test_target_selection_respects_max_targets(spark):
    corpus_df = make_documents_df(
        spark, [(i, "text") for i in range(50)] + [(None, "text")]
    )
    target_ids_df = spark.createDataFrame(
        [(i % 20,) for i in range(60)] + [(None,)], "doc_id bigint"
    )
    assert select_target_documents(corpus_df, target_ids_df).count() == 20
    assert (
        select_target_documents(
            corpus_df, target_ids_df, ImportanceSettings(max_targets=7)
        ).count()
        == 7
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    corpus_df = make_documents_df(spark, EDGE_CASE_ROWS)
    empty_df = make_documents_df(spark, [])
    model = fit_importance_model(empty_df, corpus_df)
    results = resample(corpus_df, model, 1).orderBy("position").collect()
    assert [row.position for row in results] == list(range(1, len(EDGE_CASE_ROWS) + 1))
    assert [row.log_weight for row in results] == pytest.approx(
        [0] * len(EDGE_CASE_ROWS), abs=1e-9
    )
    assert [row.doc_id for row in results if not row.selected] == [None, 1, 2, 3]
    assert resample(empty_df, fit_importance_model(empty_df, empty_df), 0.5).isEmpty()


def test_rarely_selects_low_quality_held_out_documents(spark, exports):
    corpus_df = read_table(spark, exports, "documents")
    labels_df = read_table(spark, exports, "labels")
    high_quality_df = labels_df.filter("doc_id % 2 = 0 AND quality = 1 AND toxic = 0")
    result_df = resample(
        corpus_df,
        fit_importance_model(
            select_target_documents(corpus_df, high_quality_df), corpus_df
        ),
        0.7,
    )
    held_out = result_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").collect()
    selection_rates = [
        np.mean([row.selected for row in held_out if row.quality == q]) for q in (0, 1)
    ]
    assert selection_rates[0] < 0.2 and selection_rates[1] > 0.65


def test_selects_configured_fraction_of_sample_corpus(spark, small_exports):
    results = queries.resampled_documents(spark, small_exports).collect()
    assert len(results) == read_table(spark, small_exports, "documents").count()
    assert sum(row.selected for row in results) == math.ceil(
        queries.RESAMPLE_FRACTION * len(results)
    )
