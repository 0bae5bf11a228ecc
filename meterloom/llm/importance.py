"""Data selection by importance resampling (Xie et al., NeurIPS 2023).

Two generative models, bags of hashed unigrams and bigrams, describe the target texts and the raw
corpus. A document's importance weight is the ratio of its probabilities under them. Adding Gumbel
noise to the log weights and taking the top k samples k documents without replacement, in proportion
to their weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.execution import materialize
from meterloom.llm.corpus import select_id_and_text
from meterloom.llm.expressions import deterministic_uniform
from meterloom.llm.hashing import hash_ngrams, hash_words
from meterloom.llm.sharing import broadcast
from meterloom.llm.vectors import count_hashes
from meterloom.operators.ranking import with_position

PADDED_PUNCTUATION = {mark.encode(): f" {mark} ".encode() for mark in punctuation}


@dataclass(frozen=True)
class ImportanceSettings:
    """Settings for fitting and applying an importance model.

    The raw model uses every document; the target model at most `max_targets` labelled ones.

    The target model is smoothed towards the raw one with `prior_features` pseudo-counts. Log
    weights grow with text length, so those of texts with more than `standard_features` features are
    normalised to that length. None disables the normalisation, which favours long texts.
    """

    buckets: int = 2**16
    max_targets: int = 50_000
    prior_features: float = 10_000.0
    standard_features: int | None = 256


@dataclass(frozen=True)
class ImportanceModel:
    """A fitted model whose `log_ratio` holds log p(target) - log p(raw) for each hash bucket."""

    settings: ImportanceSettings
    log_ratio: np.ndarray

    def weigh(self, text: str) -> tuple[int, float]:
        """Return the text's feature count and log importance weight."""
        features = hash_features(text)
        log_weight = self.log_ratio.take(
            (features % len(self.log_ratio)).astype(np.intp)
        ).sum()
        reference_length = self.settings.standard_features or math.inf
        return len(features), float(
            log_weight / max(1, len(features) / reference_length)
        )


def hash_features(text: str) -> np.ndarray:
    """Hash the lower-cased unigrams and bigrams. Each ASCII punctuation mark is its own token."""
    utf8 = text.lower().encode()
    for mark, padded in PADDED_PUNCTUATION.items():
        if mark in utf8:
            utf8 = utf8.replace(mark, padded)
    word_hashes = hash_words(utf8)
    return np.concatenate([word_hashes, hash_ngrams(word_hashes, 2)])


def select_target_documents(
    documents: DataFrame,
    target_ids: DataFrame,
    settings: ImportanceSettings = ImportanceSettings(),
) -> DataFrame:
    """Return the documents whose `doc_id` is in `target_ids`, sampling up to `max_targets` ids."""
    ids = target_ids.select("doc_id").dropna().distinct()
    sampled_ids = ids.orderBy(F.xxhash64("doc_id")).limit(settings.max_targets)
    return select_id_and_text(documents).join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )


def fit_importance_model(
    target_df: DataFrame,
    raw_df: DataFrame,
    settings: ImportanceSettings = ImportanceSettings(),
) -> ImportanceModel:
    """Fit feature distributions on the full `text` of both DataFrames, without deduplicating rows.

    Without any target text, all weights are equal and resampling is uniform.
    """
    raw_probs = 1 + count_hashes(raw_df, hash_features, settings.buckets)
    raw_probs /= raw_probs.sum()
    target_probs = count_hashes(target_df, hash_features, settings.buckets)
    target_probs += settings.prior_features * raw_probs
    target_probs /= target_probs.sum()
    return ImportanceModel(settings, np.log(target_probs / raw_probs))


def resample(
    documents: DataFrame, model: ImportanceModel, fraction: float, seed: int = 1
) -> DataFrame:
    """Score every row and mark `fraction` of the rows, rounded up, as selected.

    Returns one row per input row: `doc_id`, `n_features`, `log_weight`, `gumbel_key`, `position`
    (1-based, by descending key, then by id) and `selected`. A null or blank text has a null key,
    ranks last and is never selected. Null ids are sampled like any other, and duplicate rows share
    a key. The same seed gives the same selection, and a larger fraction selects a superset.
    """
    broadcast_model = broadcast(documents.sparkSession, model)

    @F.arrow_udf("n_features bigint, log_weight double")
    def compute_weights(texts: pa.Array) -> pa.Array:
        weights = [broadcast_model.value.weigh(text.as_py()) for text in texts]
        return pa.array(
            weights, pa.struct({"n_features": pa.int64(), "log_weight": pa.float64()})
        )

    gumbel_noise = -F.log(-F.log(deterministic_uniform(F.lit(seed), "doc_id", "text")))
    scored_df = materialize(
        select_id_and_text(documents)
        .select(
            "doc_id",
            gumbel_noise.alias("noise"),
            F.inline(F.array(compute_weights("text"))),
        )
        .withColumn(
            "gumbel_key", F.when(F.col("n_features") > 0, F.expr("log_weight + noise"))
        )
        .drop("noise")
    )
    sample_size = math.ceil(Fraction(str(fraction)) * scored_df.count())
    ranked_df = with_position(
        scored_df, [], [F.desc_nulls_last("gumbel_key"), "doc_id"]
    )
    return ranked_df.withColumn(
        "selected", (F.col("position") <= sample_size) & (F.col("n_features") > 0)
    )
