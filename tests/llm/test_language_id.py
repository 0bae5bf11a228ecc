from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from meterloom.llm import language_id, queries
from meterloom.llm.corpus import read_table
from meterloom.llm.language_id import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

# Synthetic languages with partially overlapping syllable sets.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka to mi ra ne su".split(),
    "bb": "sch ein ber ra ne ung".split(),
    "cc": "eau ou é ra mi que".split(),
}
SETTINGS = LanguageSettings(feature_bits=12, shard_examples=40, passes=2)


def generate_samples(start_id: int, count: int, num_words: int) -> list[tuple]:
    languages = list(SYLLABLES_BY_LANGUAGE)
    doc_ids = range(start_id, start_id + count)
    return [
        (
            i,
            generate_text(i, num_words, SYLLABLES_BY_LANGUAGE[languages[i % 3]]),
            languages[i % 3],
        )
        for i in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(900, None, "aa"), (901, "123 ...", "dd"), (902, "kato", None)]
    return fit_language_model(
        make_documents_df(spark, generate_samples(0, 120, 15) + invalid_rows), SETTINGS
    )


def test_classifies_held_out_texts_with_high_confidence(spark, model):
    held_out = generate_samples(1000, 90, 12)
    predictions = identify_languages(
        make_documents_df(spark, held_out), model
    ).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert [row.lang_pred for row in predictions] == [lang for *_, lang in held_out]
    assert 0.8 < np.mean([row.score for row in predictions]) < 1
    assert model.temperature != 1


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 500, SYLLABLES_BY_LANGUAGE['aa'])} {generate_text(2, 50_000, SYLLABLES_BY_LANGUAGE['bb'])}"
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "bb"
    )


def test_handles_edge_case_rows_and_empty_inputs(spark, model):
    rows = [*EDGE_CASE_ROWS, (9, "12 + 34 = 46 😀")]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(predictions, rows):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES_BY_LANGUAGE and 0.33 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "rows, verdict", [([], ("und", 0)), ([(1, "kato", "aa")], ("aa", 1))]
)
def test_handles_fewer_than_two_languages(spark, rows, verdict):
    fitted_model = fit_language_model(make_documents_df(spark, rows), SETTINGS)
    assert (
        identify_languages(
            make_documents_df(spark, [(1, "rane")]), fitted_model
        ).first()[1:]
        == verdict
    )


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(
            make_documents_df(spark, generate_samples(0, 3, 5)),
            LanguageSettings(max_languages=2),
        )


def test_sampling_respects_max_examples_and_keeps_rare_languages(spark):
    rows = [(i, generate_text(i, 5), "common") for i in range(500)] + [
        (500, "kato", "rare")
    ] * 3
    settings = LanguageSettings(max_examples=20)
    splits = language_id._sample_and_split(
        make_documents_df(spark, rows), {"common": 500, "rare": 3}, settings
    )
    train_counts, calibration_counts = (
        Counter(row.label for row in df.collect()) for df in splits
    )
    assert (train_counts + calibration_counts, train_counts[1]) == ({0: 19, 1: 1}, 1)


def test_l1_penalty_zeroes_small_weights():
    settings = LanguageSettings(l1=1, l2=1, learning_rate=1, rate_smoothing=1)
    weights = language_id._compute_ftrl_weights(
        np.array([-5, -1, 0.5, 3]), np.full(4, 4.0), settings
    )
    assert weights.tolist() == [1, 0, 0, -0.5]


def test_held_out_accuracy_on_sample_corpus(spark, exports):
    true_labels = dict(
        read_table(spark, exports, "documents").select("doc_id", "lang").collect()
    )
    predictions = queries.document_languages(spark, exports).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert len(predictions) == len(true_labels) and accuracy > 0.95
    assert abs(np.mean([row.score for row in held_out]) - accuracy) < 0.05
