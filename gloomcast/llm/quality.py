"""Classify text quality by comparing compressed sizes under two zstandard dictionaries.

One dictionary is trained on good text and the other on bad text. A text's margin is the number of
bytes the good dictionary saves over the bad one, per input byte. Logistic regression on held-out
examples converts the margin to log-odds. Examples are split into two folds: each trains a
dictionary pair and calibrates the other fold's pair. Scoring averages the two pairs' log-odds.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    sequence,
    transform,
    xxhash64,
)

from gloomcast.llm.arrays import batched_arrow_udf, utf8
from gloomcast.llm.frames import hash_sample, text_or_empty
from gloomcast.operators.relational import top_n_per_group, union_by_name
from gloomcast.runtime import materialize, run_concurrently

# Compress in short frames. In a long frame, back-references to the text itself replace dictionary
# matches, so the margin would shrink with text length.
FRAME_BYTES = 128
LEVEL = 3
# Text size at which the evidence feature is 0.5. Shorter texts score closer to the class prior.
HALF_EVIDENCE_BYTES = 256
PASSAGES_PER_EXAMPLE = 16
# L2 penalties for expected weight scales of about 1, 70 and 700, as margins are a few hundredths.
_RIDGE = np.array([1, 2e-4, 2e-6])


@dataclass(frozen=True)
class DictionaryPair:
    """Good and bad dictionaries, with regression weights for the intercept, evidence and margin."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def terms(self, texts: pa.Array) -> np.ndarray:
        """Return the feature matrix, with one (intercept, evidence, margin) row per text."""
        compress_good = _build_compressor(self.good).compress
        compress_bad = _build_compressor(self.bad).compress
        features = np.ones((len(texts), 3))
        for row, data in zip(features, texts.to_pylist(), strict=True):
            frames = [
                data[i : i + FRAME_BYTES] for i in range(0, len(data), FRAME_BYTES)
            ]
            bytes_saved = sum(map(len, map(compress_bad, frames))) - sum(
                map(len, map(compress_good, frames))
            )
            smoothed_size = len(data) + HALF_EVIDENCE_BYTES
            row[1:] = len(data) / smoothed_size, bytes_saved / smoothed_size
        return features


@dataclass(frozen=True)
class QualityModel:
    """An ensemble of calibrated dictionary pairs."""

    pairs: tuple[DictionaryPair, ...]

    def probability(self, text: Column | str) -> Column:
        """Return the predicted probability that a text is good."""
        return batched_arrow_udf(lambda: self._probabilities, "double")(utf8(text))

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        log_odds = [
            (pair.terms(texts) * pair.weights).sum(axis=1) for pair in self.pairs
        ]
        return pa.array(_sigmoid(np.mean(log_odds, axis=0)))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 4000,
    dictionary_bytes: int = 16 << 10,
) -> QualityModel:
    """Train a quality model on documents labelled 1 (good) or 0 (bad) in ``labels``.

    At most ``max_examples`` documents per class are sampled by key hash. Each contributes up to
    ``PASSAGES_PER_EXAMPLE`` evenly spaced passages to a dictionary. Its full text is used to
    calibrate the other fold's pair, reweighted to match the original class distribution.

    Null keys, other label values and keys with conflicting labels are ignored; duplicate keys
    count once. With no examples every score is 0.5, and with a single class every score is biased
    towards that class.
    """
    texts = docs.select(col(key).alias("key"), text_or_empty(text).alias("text"))
    doc_labels = labels.select(
        col(key).alias("key"), col(label).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("key")
        .agg(avg("label").alias("label"))
    )
    doc_labels = materialize(
        doc_labels.filter("label IN (0, 1)").join(texts, "key", "left_semi")
    )
    class_sizes = dict(doc_labels.groupBy("label").count().collect())

    sampled_labels = union_by_name(
        hash_sample(
            doc_labels.filter(col("label") == n),
            "key",
            class_sizes.get(n, 0),
            max_examples,
        )
        for n in (0, 1)
    )
    examples = top_n_per_group(
        texts.join(broadcast(sampled_labels), "key"), ["key"], ["text"], 1
    )
    # Split by text hash so duplicates share a fold and cannot leak into the calibration set.
    examples = materialize(examples.withColumn("half", xxhash64("text") > 0))

    def fit_fold(fold: bool) -> DictionaryPair:
        pair = _train_dictionary_pair(
            examples.filter(col("half") == fold), dictionary_bytes
        )
        holdout = examples.filter(col("half") != fold).select(
            "label", _compression_features(pair, "text")
        )
        samples = np.array([[y, *x] for y, x in sorted(holdout.collect())]).reshape(
            -1, 4
        )
        return replace(
            pair, weights=_calibrate(samples[:, 1:], samples[:, 0], class_sizes)
        )

    fold_jobs = partial(fit_fold, False), partial(fit_fold, True)
    return QualityModel(tuple(run_concurrently(docs.sparkSession, *fold_jobs)))


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Only the text column is used. Null and empty texts are scored on the intercept alone.
    """
    scored = docs.withColumn("score", model.probability(text))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, without adding columns."""
    return docs.filter(model.probability(text) >= threshold)


def _train_dictionary_pair(examples: DataFrame, size: int) -> DictionaryPair:
    """Train one dictionary per class.

    If either class has no text, both dictionaries are empty and every margin is zero.
    """
    passages = examples.select(
        "label", explode(_sample_passages(col("text"))).alias("passage")
    )
    shuffled = sorted(
        passages.select(xxhash64("passage"), "label", utf8("passage")).collect()
    )
    good, bad = (
        _train_dictionary(
            [bytes(data) for _, label, data in shuffled if label == target], size
        )
        for target in (1, 0)
    )
    return DictionaryPair(good, bad) if good and bad else DictionaryPair(b"", b"")


def _compression_features(pair: DictionaryPair, text: str) -> Column:
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(pair.terms(texts).tolist())

    return batched_arrow_udf(lambda: extract_features, "array<double>")(utf8(text))


def _sample_passages(text: Column) -> Column:
    length = greatest(F.length(text), lit(1))
    step = greatest(ceil(length / PASSAGES_PER_EXAMPLE).cast("int"), lit(FRAME_BYTES))
    starts = sequence(lit(1), length, step)
    return transform(starts, lambda start: text.substr(start, lit(FRAME_BYTES)))


def _train_dictionary(passages: list[bytes], size: int) -> bytes:
    passages = [passage for passage in passages if passage]
    try:
        return zstandard.train_dictionary(
            size, passages, k=32, d=6, level=LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to the raw text as the dictionary.
        return b"".join(passages)[:size]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        LEVEL, zstd_dict, write_dict_id=False, write_content_size=False
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibrate(
    features: np.ndarray, labels: np.ndarray, class_sizes: dict
) -> tuple[float, ...]:
    """Fit a weighted logistic regression, L2-regularised towards the prior log-odds.

    Regularisation also keeps the optimum finite when the classes are separable.
    """
    prior = np.array(
        [np.log((class_sizes.get(1, 0) + 1) / (class_sizes.get(0, 0) + 1)), 0, 0]
    )
    sample_weights = np.ones(len(labels))
    for label in np.unique(labels):
        sample_weights[labels == label] = class_sizes[label] / np.sum(labels == label)
    sample_weights *= len(labels) / max(sample_weights.sum(), 1)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = _RIDGE @ (weights - prior) ** 2 / 2
        return sample_weights @ (np.logaddexp(0, logits) - labels * logits) + penalty

    weights = prior.copy()
    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + _RIDGE * (
            weights - prior
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + np.diag(_RIDGE)
        step = np.linalg.solve(hessian, gradient)
        while gradient @ step > 1e-9 and loss(weights - step) >= loss(weights):
            step /= 2
        if gradient @ step <= 1e-9:
            return tuple(weights.tolist())
        weights -= step
