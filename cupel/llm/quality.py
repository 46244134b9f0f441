"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. The normal equations then have a
fixed size and are summed across partitions, so training uses every labelled row regardless of dataset size.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cupel.llm.tasks import map_column, sum_over_partitions
from cupel.llm.texts import (
    to_binary_array,
    to_byte_buffer,
    run_start_mask,
    segment_sums,
    split_words,
)

# Character classes whose ratios are used as features. Non-ASCII bytes and other symbols form two more classes.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".?",
    ",;:",
    "!",
)
_NUM_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 2
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHARACTER_CLASSES) if chr(code) in chars),
            _NUM_CHARACTER_CLASSES - 1 - (code > 127),
        )
        for code in range(256)
    ]
)
_NUM_STATISTICS = _NUM_CHARACTER_CLASSES + 7

# Bin edges of the ridge score histogram used for calibration.
_BIN_EDGES = np.linspace(-0.25, 1.25, 511)


def text_statistics(text: Column) -> Column:
    """Compute quality statistics over the full text, packed as binary. A null text is treated as empty."""
    return map_column(text, _compute_statistics, "binary")


def _compute_statistics(texts: pa.Array) -> pa.Array:
    content, offsets = to_byte_buffer(texts)
    flat_indices = (
        np.repeat(np.arange(len(texts)) * _NUM_CHARACTER_CLASSES, np.diff(offsets))
        + _BYTE_TO_CLASS[content]
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(texts) * _NUM_CHARACTER_CLASSES
    ).reshape(-1, _NUM_CHARACTER_CLASSES)

    words = split_words(texts)
    word_sizes = pc.binary_length(words.distinct).to_numpy()
    num_words = np.maximum(words.lengths, 1)
    repeats_previous = ~(run_start_mask(words.codes) | run_start_mask(words.owners))
    distinct_words, distinct_trigrams = (
        np.diff(words.shingle_sets(width)[1]) for width in (1, 3)
    )
    ratios = [
        class_counts / np.maximum(np.diff(offsets), 1)[:, None],
        words.total(word_sizes <= 3) / num_words,
        words.total(word_sizes >= 16) / num_words,
        segment_sums(repeats_previous, words.bounds) / num_words,
        1 - distinct_trigrams / np.maximum(num_words - 2, 1),
    ]
    lexical_diversity = np.log1p(distinct_words) / np.log1p(num_words)
    # The square root stabilizes the variance across small and large ratios.
    columns = [
        np.log1p(words.lengths),
        np.log1p(words.total(word_sizes) / num_words),
        lexical_diversity,
        *map(np.sqrt, ratios),
    ]
    packed = np.column_stack(columns).astype(np.float32).ravel()
    return to_binary_array(packed, np.arange(len(texts) + 1) * _NUM_STATISTICS).cast(
        pa.binary()
    )


def _unpack_statistics(statistics: pa.Array) -> np.ndarray:
    return (
        to_byte_buffer(statistics)[0]
        .view(np.float32)
        .reshape(-1, _NUM_STATISTICS)
        .astype(np.float64)
    )


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample ``num_features`` features for a kernel with one bandwidth (standard deviation) per input."""
        return cls(
            np.random.default_rng(seed).standard_normal(
                (len(bandwidths), num_features // 2)
            )
            / bandwidths[:, None]
        )

    def of(self, inputs: np.ndarray) -> np.ndarray:
        angles = inputs @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityClassifier:
    """A ridge model with ``mean_label`` as intercept and a calibration curve from ``scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    mean_label: float
    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        num_features: int = 384,
        bandwidth: float = 6.0,
        l2_penalty: float = 0.3,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Fit the classifier on ``statistics`` (from ``text_statistics``) and a ``label`` from 0 (bad) to 1 (good).

        ``bandwidth`` is the kernel width in standard deviations of each statistic. Calibration uses exact
        leave-one-out scores, so it needs no holdout set. Rows with nulls are dropped, and duplicate rows count once
        per occurrence. With no examples, every text with words scores 0.5. ``examples`` is scanned three times, so it
        should be materialized.
        """
        examples = examples.select("statistics", col("label").cast("double")).dropna()

        def aggregate(batch_fn, *shape: int) -> np.ndarray:
            def partial_sums(batches):
                return (
                    batch_fn(
                        _unpack_statistics(batch["statistics"]),
                        batch["label"].to_numpy(),
                    )
                    for batch in batches
                )

            return sum_over_partitions(examples, partial_sums, shape)

        def compute_moments(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    (np.column_stack([inputs, labels]) ** power).sum(axis=0)
                    for power in range(3)
                ]
            )

        counts, sums, sum_squares = aggregate(compute_moments, 3, _NUM_STATISTICS + 1)
        mean_label = sums[-1] / counts[-1] if counts[-1] else 0.5
        variances = sum_squares / counts.clip(1) - (sums / counts.clip(1)) ** 2
        feature_map = FourierFeatures.draw(
            bandwidth * np.sqrt(variances[:-1].clip(1e-4)), num_features, seed
        )
        feature_dim = 2 * feature_map.frequencies.shape[1]

        def build_normal_equations(
            inputs: np.ndarray, labels: np.ndarray
        ) -> np.ndarray:
            features = feature_map.of(inputs)
            return features.T @ np.column_stack([features, labels - mean_label])

        equations = aggregate(build_normal_equations, feature_dim, feature_dim + 1)
        inverse = np.linalg.inv(equations[:, :-1] + l2_penalty * np.eye(feature_dim))
        weights = inverse @ equations[:, -1]

        def build_histogram(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
            features = feature_map.of(inputs)
            leverage = np.einsum("ij,ij->i", features @ inverse, features)
            loo_scores = (mean_label + features @ weights - leverage * labels) / (
                1 - leverage
            )
            bins = _BIN_EDGES.searchsorted(loo_scores)
            return np.array(
                [
                    np.bincount(bins, values, len(_BIN_EDGES) + 1)
                    for values in (None, loo_scores, labels)
                ]
            )

        return cls(
            feature_map,
            weights,
            mean_label,
            *isotonic_points(aggregate(build_histogram, 3, len(_BIN_EDGES) + 1).T)
        )

    def probability(self, statistics: Column) -> Column:
        """Predict the probability that a text is good from its statistics. Null texts and texts without words get 0.

        Out-of-distribution texts score close to the mean training label. The result depends only on the text, so
        duplicate rows and other columns do not affect it.
        """

        def predict(packed: pa.Array) -> pa.Array:
            inputs = _unpack_statistics(packed)
            scores = self.mean_label + self.features.of(inputs) @ self.weights
            return pa.array(
                np.where(
                    inputs[:, 0] > 0,
                    np.interp(scores, self.scores, self.probabilities),
                    0.0,
                )
            )

        return map_column(statistics, predict, "double")


def isotonic_points(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators, and return each pool's mean score and mean label.

    Each row of ``bins`` is (count, sum of scores, sum of labels), and the rows must be sorted by score.
    """
    pools: list[np.ndarray] = []
    for pool in bins[bins[:, 0] > 0]:
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools or [(1, 0.5, 0.5)]).T
    return score_sums / counts, (label_sums / counts).clip(0, 1)
