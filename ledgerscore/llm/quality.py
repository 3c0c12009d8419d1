"""A document quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's raw score (``strength``) is a weighted sum of its text features, and one document is preferred to
another with probability ``sigmoid(difference of raw scores)``. Pairwise comparisons determine raw scores only up
to an additive constant, so the classification threshold is set at a quantile of the corpus.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm.frames import select_id_and_text, map_text_batches
from ledgerscore.llm.words import (
    positions_in_segments,
    sort_segments,
    tokenize_whitespace,
    sum_segments,
)
from ledgerscore.operators.batches import to_point_column, to_point_matrix
from ledgerscore.sources.workspace import materialize

# Each character class defines one feature: the fraction of a text's bytes in that class.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "pauses": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "line_feeds": "\n",
}
FEATURES = (
    *CHARACTER_CLASSES,
    "length",
    "word_length",
    "short_words",
    "stutters",
    "repeated_words",
    "repeated_phrases",
)

# Repeated words are counted only within chunks of this size, since any long text eventually reuses its vocabulary.
CHUNK_WORDS = 256
PHRASE_WORDS = 6

# Features lie in [0, 1] and use a piecewise linear encoding over these knots, so their effects can be nonlinear.
KNOTS = np.array([0, 0.01, 0.025, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75, 1])

# Minimum score for a document to be accepted.
PASS_THRESHOLD = 0.3

# Raw scores are quantized to this step, which keeps the corpus histogram both small and exact.
RAW_SCORE_STEP = 1 / 256


@dataclass(frozen=True)
class QualityRanker:
    """A piecewise linear ranker whose ``slope`` and ``intercept`` map raw scores to the log-odds of high quality."""

    weights: np.ndarray
    slope: float
    intercept: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return (
            np.round(encode_piecewise_linear(features) @ self.weights / RAW_SCORE_STEP)
            * RAW_SCORE_STEP
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    examples_per_label: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Train a ranker on ``labels`` (``doc_id`` and ``quality``, 0 or 1) and score each document's full text.

    The ranker is fitted on a seeded sample of at most ``examples_per_label`` documents per label. The
    lowest-scoring ``reject_share`` of all documents is then rejected; this defaults to the ranker's estimate of
    the low-quality fraction of the corpus. Documents with equal raw scores always get the same prediction.

    Returns one row per input row, including null and duplicate IDs: ``doc_id``, ``score`` (0 to 1, equal to
    ``PASS_THRESHOLD`` at the cutoff), ``predicted`` (1 if accepted) and ``strength`` (the raw score). Null or blank
    texts score 0, have a null ``strength`` and are excluded from training and the quantile. Null or conflicting
    labels are ignored. If either class has no examples, all texts tie and are accepted. Other columns are ignored.
    """
    features = materialize(extract_text_features(docs))
    examples, totals = _sample_training_examples(
        features, labels, examples_per_label, seed
    )
    ranker = fit_ranker(*examples, seed=seed, totals=totals)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw_scores = ranker.strengths(to_point_matrix(batch, len(FEATURES)))
            is_blank = batch["n_words"].to_numpy() == 0
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "strength": pa.array(raw_scores, mask=is_blank),
                }
            )

    doc_scores = features.mapInArrow(score_batches, "doc_id BIGINT, strength DOUBLE")
    histogram = (
        doc_scores.dropna(subset="strength")
        .groupBy("strength")
        .count()
        .toArrow()
        .sort_by("strength")
    )
    score_values = histogram["strength"].to_numpy()
    counts = histogram["count"].to_numpy()
    reject_rate = (
        _sigmoid(-ranker.slope * score_values - ranker.intercept)
        if reject_share is None
        else reject_share
    )
    threshold = find_quantile_threshold(
        score_values, counts, float(np.sum(counts * reject_rate))
    )

    odds = F.exp(
        F.col("strength") - threshold + math.log(PASS_THRESHOLD / (1 - PASS_THRESHOLD))
    )
    scored = doc_scores.withColumn("score", F.coalesce(1 - 1 / (1 + odds), F.lit(0.0)))
    return scored.select(
        "doc_id",
        "score",
        (F.col("score") >= PASS_THRESHOLD).cast("int").alias("predicted"),
        "strength",
    )


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``point``, the vector of ``FEATURES`` computed over the full text."""

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        word_counts, features = _compute_feature_matrix(batch["text"])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": word_counts,
                "point": to_point_column(features),
            }
        )

    return map_text_batches(
        select_id_and_text(docs),
        featurize_batch,
        "doc_id BIGINT, n_words BIGINT, point ARRAY<FLOAT>",
    )


def encode_piecewise_linear(features: np.ndarray) -> np.ndarray:
    """Encode each feature as its relative position between each pair of adjacent knots, clipped to [0, 1]."""
    encoded = np.clip((features[:, :, None] - KNOTS[:-1]) / np.diff(KNOTS), 0, 1)
    return encoded.reshape(len(features), features.shape[1] * (len(KNOTS) - 1))


def fit_pairwise_weights(
    chosen: np.ndarray, rejected: np.ndarray, penalty: float = 1.0
) -> np.ndarray:
    """Fit weights that minimize the logistic loss on pairwise differences of the encoded features."""
    return _fit_logistic(
        encode_piecewise_linear(chosen) - encode_piecewise_linear(rejected), penalty
    )


def fit_ranker(
    positives: np.ndarray,
    negatives: np.ndarray,
    n_pairs: int = 40_000,
    seed: int = 0,
    totals: Sequence[int] | None = None,
) -> QualityRanker:
    """Fit a ranker on ``n_pairs`` seeded positive-negative pairs, sampling evenly from each class's examples.

    If ``totals`` gives the positive and negative counts before sampling, the odds are calibrated to that class ratio.
    """
    if not len(positives) or not len(negatives):
        return QualityRanker(
            np.zeros(encode_piecewise_linear(positives).shape[1]), 0.0, math.inf
        )
    rng = np.random.default_rng(seed)
    weights = fit_pairwise_weights(
        *(
            examples[rng.permutation(n_pairs) % len(examples)]
            for examples in (positives, negatives)
        )
    )
    sizes = [len(positives), len(negatives)]
    signs = np.repeat([1.0, -1.0], sizes)
    sample_weights = np.repeat(np.divide(totals or sizes, sizes), sizes)
    raw_scores = (
        encode_piecewise_linear(np.concatenate([positives, negatives])) @ weights
    )
    slope, intercept = _fit_logistic(
        np.stack([raw_scores * signs, signs], axis=1),
        penalty=0.01,
        counts=sample_weights,
    )
    return QualityRanker(weights, slope, intercept)


def find_quantile_threshold(
    scores: np.ndarray, counts: np.ndarray, target_count: float
) -> float:
    """Return the threshold that splits the sorted ``scores`` so the count below it is closest to ``target_count``."""
    if not len(scores):
        return 0.0
    thresholds = np.concatenate(
        [scores[:1] - 1, (scores[:-1] + scores[1:]) / 2, scores[-1:] + 1]
    )
    return float(
        thresholds[
            np.abs(np.concatenate([[0], np.cumsum(counts)]) - target_count).argmin()
        ]
    )


def _compute_feature_matrix(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = tokenize_whitespace(texts)
    word_counts = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts

    byte_classes = np.zeros(256, np.int32)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values(), start=1):
        byte_classes[list(characters.encode())] = class_id
    n_classes = len(CHARACTER_CLASSES) + 1
    byte_counts = np.diff(words.byte_bounds)
    bin_indices = (
        np.repeat(np.arange(len(texts), dtype=np.int32) * n_classes, byte_counts)
        + byte_classes[words.data]
    )
    class_ratios = (
        np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
            -1, n_classes
        )[:, 1:]
        / byte_counts[:, None]
    )

    word_hashes = words.hashes()
    adjacent_repeats = np.concatenate(
        [[False], word_hashes[1:] == word_hashes[:-1], [False]]
    )
    adjacent_repeats[words.bounds] = False
    phrases, phrase_bounds = words.shingles(PHRASE_WORDS)
    chunk_bounds = np.append(
        np.flatnonzero(positions_in_segments(words.bounds) % CHUNK_WORDS == 0),
        len(word_hashes),
    )
    columns = [
        np.log2(word_counts) / 20,
        sum_segments(word_lengths, words.bounds) / word_counts / 20,
        sum_segments(word_lengths <= 3, words.bounds) / word_counts,
        sum_segments(adjacent_repeats, words.bounds) / word_counts,
        sum_segments(~sort_segments(word_hashes, chunk_bounds), words.bounds)
        / word_counts,
        sum_segments(~sort_segments(phrases, phrase_bounds), phrase_bounds)
        / word_counts,
    ]
    return words.counts, np.column_stack([class_ratios, *columns]).clip(0, 1).astype(
        np.float32
    )


def _sample_training_examples(
    features: DataFrame, labels: DataFrame, limit: int, seed: int
) -> tuple[list[np.ndarray], list[int]]:
    """Return features for at most ``limit`` positive and ``limit`` negative documents, and each class's total count."""
    doc_labels = labels.select("doc_id", F.col("quality").cast("int")).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.expr("IF(min(quality) = max(quality), min(quality), NULL)").alias("quality")
    )
    labeled = features.filter("n_words > 0").join(doc_labels, "doc_id")
    sort_keys = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "point"]
    class_dfs = [labeled.filter(F.col("quality") == label) for label in (1, 0)]
    samples = [
        df.orderBy(*sort_keys).limit(limit).toArrow().sort_by("doc_id")
        for df in class_dfs
    ]
    totals = [
        len(sample) if len(sample) < limit else df.count()
        for df, sample in zip(class_dfs, samples)
    ]
    return [to_point_matrix(sample, len(FEATURES)) for sample in samples], totals


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic(
    features: np.ndarray, penalty: float, counts: np.ndarray | float = 1.0
) -> np.ndarray:
    """Minimize ``sum(counts * log(1 + exp(-features @ w))) + penalty * w @ w / 2`` using damped Newton steps."""

    def compute_loss(weights: np.ndarray) -> float:
        return (
            counts * np.logaddexp(0, -features @ weights)
        ).sum() + penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    while True:
        error_probs = _sigmoid(-features @ weights)
        negative_gradient = features.T @ (counts * error_probs) - penalty * weights
        hessian = (features.T * (counts * error_probs * (1 - error_probs))) @ features
        step = np.linalg.solve(
            hessian + penalty * np.eye(len(weights)), negative_gradient
        )
        if step @ negative_gradient < 1e-6:
            return weights
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights = weights + step
