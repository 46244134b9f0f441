import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from cupel.llm import queries
from cupel.llm.quality import (
    FourierFeatures,
    QualityClassifier,
    isotonic_points,
    text_statistics,
)
from cupel.sources.datasets import read_table
from cupel.sources.scratch import materialize
from tests.llm.support import documents, edge_case_documents, generate_text
from tests.support import frame, rows


def junk(seed):
    """Generate low-quality text: all caps, symbol-heavy or repetitive."""
    words = generate_text(seed, 30 + seed % 150).split()
    return [
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(sorted(words[:4] * 20)),
    ][seed % 3]


def documents_with_statistics(spark, texts):
    return documents(spark, list(enumerate(texts))).withColumn(
        "statistics", text_statistics(col("text"))
    )


def scores(spark, classifier, texts):
    return [
        score
        for _, score in rows(
            documents_with_statistics(spark, texts),
            "doc_id",
            classifier.probability(col("statistics")),
        )
    ]


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        generate_text(seed, 30 + seed % 150) if seed % 2 else junk(seed)
        for seed in range(300)
    ]
    return materialize(
        documents_with_statistics(spark, texts).withColumn("label", col("doc_id") % 2)
    )


@pytest.fixture(scope="module")
def classifier(examples):
    return QualityClassifier.fit(examples)


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 8_000, seed=0).of(points)
    kernel = np.exp(-0.5 * (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2))
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_distributed_fit_matches_local_ridge_regression(examples, classifier):
    statistics, labels = zip(*rows(examples, "statistics", "label"))
    features = classifier.features.of(
        np.array([np.frombuffer(packed, np.float32) for packed in statistics], float)
    )
    weights = np.linalg.solve(
        features.T @ features + 0.3 * np.eye(384), features.T @ (np.array(labels) - 0.5)
    )
    assert classifier.weights == pytest.approx(weights, abs=1e-8)


def test_isotonic_calibration_pools_non_increasing_bins():
    bins = np.array(
        [(2, 0.2, 0), (0, 0, 0), (1, 0.3, 1), (3, 1.3, 0), (1, 0.8, 1), (1, 1.0, 1)]
    )
    assert np.array(isotonic_points(bins)) == pytest.approx(
        np.array([[0.1, 0.4, 0.9], [0, 0.25, 1]])
    )


def test_probabilities_are_calibrated_with_noisy_labels(spark, examples):
    noisy_df = examples.withColumn(
        "label", expr("if(doc_id % 10 < 2, 1 - label, label)")
    )
    texts = [
        *(generate_text(seed, 100) for seed in range(500, 530)),
        *map(junk, range(500, 530)),
    ]
    probabilities = np.reshape(
        scores(spark, QualityClassifier.fit(noisy_df), texts), (2, -1)
    )
    assert probabilities.mean(axis=1) == pytest.approx([0.8, 0.2], abs=0.1)


def test_scores_edge_case_documents(spark, classifier):
    texts = [text for _, text in edge_case_documents()]
    probabilities = scores(spark, classifier, texts)
    assert probabilities[:3] == [0, 0, 0] and all(
        0 <= score <= 1 for score in probabilities
    )
    assert (
        probabilities[7] == pytest.approx(probabilities[8]) and probabilities[7] > 0.5
    )
    assert scores(spark, classifier, []) == []


def test_fit_ignores_invalid_and_held_out_labels(spark, examples):
    held_out = [
        (doc_id, 1)
        for (doc_id,) in rows(examples.filter(queries.in_fold(0, 5)), "doc_id")
    ]
    labels_df = frame(
        spark,
        "doc_id long, quality int",
        [*held_out, (None, 1), (1, None), (2, 7), (9_999, 1)],
    )
    classifier = queries.fit_quality(examples.select("doc_id", "statistics"), labels_df)
    assert scores(spark, classifier, ["some words", None]) == [0.5, 0]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    accuracy_df = (
        scored_df.filter("held_out")
        .groupBy("quality")
        .agg(avg(expr("predicted = quality").cast("int")))
    )
    assert all(accuracy > 0.9 for _, accuracy in rows(accuracy_df))
