"""Language identification by sparse multinomial logistic regression.

Each text is represented as a TF-IDF vector of hashed character n-grams. The weights are learned by
follow-the-regularised-leader with elastic-net penalties (McMahan et al., KDD 2013) on shards that
are averaged after every epoch (McDonald et al., NAACL 2010). Temperature scaling, fitted on
held-out examples, turns the scores into calibrated probabilities (Guo et al., ICML 2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.execution import materialize, scratch_scope
from meterloom.llm.corpus import select_id_and_text
from meterloom.llm.expressions import deterministic_uniform
from meterloom.llm.sharing import broadcast
from meterloom.llm.vectors import Batches, count_hashes, sum_vectors

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# The odd integer nearest to 2**32 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B9
TEMPERATURES = np.geomspace(1 / 64, 16, 201)


@dataclass(frozen=True)
class LanguageSettings:
    """Hyperparameters for fitting a language classifier.

    Document frequencies cover every labelled row. Weights and temperature are fitted on at most
    `max_examples` distinct rows, sampled to balance rare and common languages. A model has
    `2**feature_bits` weights for each of at most `max_languages` languages, which bounds its
    broadcast size; more languages raise an error.
    """

    longest_ngram: int = 4
    feature_bits: int = 17
    max_languages: int = 256
    max_examples: int = 20_000
    calibration_share: float = 0.15
    shard_examples: int = 2_000
    passes: int = 3
    learning_rate: float = 0.3
    rate_smoothing: float = 0.01
    l1: float = 1e-4
    l2: float = 1e-3

    @property
    def features(self) -> int:
        return 2**self.feature_bits


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `weights` has one row per feature and one column per language."""

    settings: LanguageSettings
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's feature indices and their L2-normalised sublinear TF-IDF values."""
        features, counts = count_ngrams(text, self.settings)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[features]
        return features, values / np.linalg.norm(values)

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return temperature-scaled logits, with one row per text and one column per language."""
        vectors = (self.vector(text.as_py()) for text in texts)
        rows = [
            values @ self.weights.take(features, axis=0) for features, values in vectors
        ]
        return (
            np.array(rows, np.float64).reshape(-1, len(self.languages))
            / self.temperature
        )


def fit_language_model(
    documents: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model to predict `lang` from `text`, ignoring rows with a null language or no letters.

    Duplicate rows all count towards document frequencies, but are deduplicated for training. With
    no examples, the model has no languages. The result does not depend on row order.
    """
    labelled_df = (
        documents.select("text", "lang")
        .dropna()
        .filter(F.col("text").rlike(LETTER_PATTERN))
    )
    lang_counts = dict(
        labelled_df.groupBy("lang").count().limit(settings.max_languages + 1).collect()
    )
    if len(lang_counts) > settings.max_languages:
        raise ValueError(f"more than max_languages={settings.max_languages} languages")
    languages = tuple(sorted(lang_counts))

    doc_freqs = count_hashes(
        labelled_df, lambda t: count_ngrams(t, settings)[0], settings.features
    )
    idf = 1 + np.log(
        (1 + sum(lang_counts.values())) / (1 + doc_freqs), dtype=np.float32
    )
    initial_weights = np.zeros((settings.features, len(languages)), np.float32)
    model = LanguageModel(settings, languages, idf, initial_weights)
    if len(languages) < 2:
        return model
    with scratch_scope():
        train_df, calibration_df = _sample_and_split(labelled_df, lang_counts, settings)
        model = replace(model, weights=_fit_weights(train_df, model))
        return replace(model, temperature=_fit_temperature(calibration_df, model))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, including duplicates and null ids.

    The score is the calibrated probability of `lang_pred`, based only on the row's full text.
    Ties go to the first language in code-point order. A null text, a text without letters, and
    any text given to a model without languages are labelled `und` with score 0.
    """
    texts = select_id_and_text(documents)
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return texts.select("doc_id", F.inline(F.array(undetermined)))
    broadcast_model = broadcast(documents.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probabilities = np.exp(_log_softmax(broadcast_model.value.logits(texts)))
        predicted_langs = pa.array(broadcast_model.value.languages).take(
            probabilities.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predicted_langs, probabilities.max(axis=1)], ["lang_pred", "score"]
        )

    prediction = F.when(F.col("text").rlike(LETTER_PATTERN), predict("text")).otherwise(
        undetermined
    )
    return texts.select("doc_id", F.inline(F.array(prediction)))


def count_ngrams(
    text: str, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed character n-grams of the lower-cased text and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    code_points = np.maximum(code_points, ord(" "))
    hashes = [code_points * HASH_MULTIPLIER]
    for offset in range(1, settings.longest_ngram):
        hashes.append((hashes[-1][:-1] + code_points[offset:]) * HASH_MULTIPLIER)
    return np.unique(
        np.concatenate(hashes) >> (32 - settings.feature_bits), return_counts=True
    )


def _sample_and_split(
    labelled_df: DataFrame, lang_counts: dict[str, int], settings: LanguageSettings
) -> tuple[DataFrame, DataFrame]:
    """Sample rows and split them into training and calibration sets. Duplicates share a split."""
    label = F.array_position(F.lit(sorted(lang_counts)), F.col("lang")).cast("int") - 1
    class_size = F.lit(
        [float(lang_counts[language]) for language in sorted(lang_counts)]
    )[label]
    keyed_df = labelled_df.select(
        "text",
        label.alias("label"),
        (deterministic_uniform("lang", "text") * class_size).alias("draw"),
    )
    lowest_keys = (
        keyed_df.select("draw").distinct().orderBy("draw").limit(settings.max_examples)
    )
    (threshold,) = lowest_keys.agg(F.max("draw")).first()
    sample_df = materialize(keyed_df.filter(F.col("draw") <= threshold).distinct())

    # Always train on each language's first example, so that no language is held out entirely.
    min_keys = [
        key for _, key in sample_df.groupBy("label").agg(F.min("draw")).collect()
    ]
    is_held_out = (deterministic_uniform("text") < settings.calibration_share) & ~F.col(
        "draw"
    ).isin(min_keys)
    return sample_df.filter(~is_held_out), sample_df.filter(is_held_out)


def _fit_weights(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    settings = model.settings
    n_shards = math.ceil(examples.count() / settings.shard_examples)
    state = np.zeros((2, *model.weights.shape), np.float32)
    for epoch in range(settings.passes):
        shuffle_key = F.xxhash64(F.lit(epoch), "draw")
        sharded_df = examples.repartitionById(
            n_shards, F.pmod(shuffle_key, F.lit(n_shards)).cast("int")
        )
        broadcast_state = broadcast(examples.sparkSession, (model, state))
        delta = sum_vectors(
            sharded_df.sortWithinPartitions(shuffle_key),
            partial(_train_shard, broadcast_state),
            state.size,
        )
        state = state + (delta / n_shards).reshape(state.shape).astype(np.float32)
        broadcast_state.destroy()
    return _compute_ftrl_weights(*state, settings)


def _train_shard(shared: Broadcast, batches: Batches) -> np.ndarray:
    """Run one epoch of FTRL-Proximal over a shard and return the optimiser state delta."""
    model, initial_state = shared.value
    settings = model.settings
    z, grad_sq_sum = state = initial_state.copy()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            features, values = model.vector(text.as_py())
            old_z, old_grad_sq_sum = state.take(features, axis=1)
            weights = _compute_ftrl_weights(old_z, old_grad_sq_sum, settings)
            error = np.exp(_log_softmax(values @ weights))
            error[label] -= 1
            gradient = np.outer(values, error)
            grad_sq_sum[features] = new_grad_sq_sum = old_grad_sq_sum + gradient**2
            sigma = (
                np.sqrt(new_grad_sq_sum) - np.sqrt(old_grad_sq_sum)
            ) / settings.learning_rate
            z[features] = old_z + gradient - sigma * weights
    return (state - initial_state).ravel()


def _compute_ftrl_weights(
    z: np.ndarray, grad_sq_sum: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    """Return the weights that minimise the cumulative regularised loss.

    A weight is zero where the magnitude of its linear accumulator `z` is at most `l1`.
    """
    quadratic_coef = (
        settings.rate_smoothing + np.sqrt(grad_sq_sum)
    ) / settings.learning_rate + settings.l2
    return (np.clip(z, -settings.l1, settings.l1) - z) / quadratic_coef


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises cross-entropy on the examples, or 1 if there are none.

    A log-normal prior prevents overconfidence on a small sample with no errors.
    """
    broadcast_model = broadcast(examples.sparkSession, model)

    def compute_losses(batches: Batches) -> np.ndarray:
        loss = np.zeros(len(TEMPERATURES))
        for batch in batches:
            logits = broadcast_model.value.logits(batch["text"])
            label_indices = np.arange(len(batch)), batch["label"].to_numpy()
            loss -= [
                _log_softmax(logits / temperature)[label_indices].sum()
                for temperature in TEMPERATURES
            ]
        return loss

    loss = (
        sum_vectors(examples, compute_losses, len(TEMPERATURES))
        + np.log(TEMPERATURES) ** 2 / 2
    )
    return float(TEMPERATURES[loss.argmin()])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
