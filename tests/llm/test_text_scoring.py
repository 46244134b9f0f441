import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.llm import log_bilinear, queries
from cupel.llm.log_bilinear import SYMBOLS, LogBilinear
from cupel.llm.text_scoring import TextScorer
from tests.llm.support import (
    documents,
    edge_case_documents,
    generate_text,
    extract_words,
)
from tests.support import assert_same_rows, sort_records, physical_plan, rows


def unigram_scores(train_records, records):
    counts = Counter(
        token for _, text in train_records for token in [*extract_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    for doc_id, text in records:
        token_counts = [counts[token] for token in [*extract_words(text), None]]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), math.fsum(
            math.log10((count + 1) / total) for count in token_counts
        )


def random_network():
    rng = np.random.default_rng(0)
    shape = LogBilinear.untrained(np.ones(SYMBOLS), 0).parameters.shape
    return LogBilinear(
        rng.uniform(0.1, 9, SYMBOLS), rng.normal(0, 0.4, shape).astype(np.float32)
    )


def test_next_symbol_probabilities_sum_to_one():
    sequences = np.column_stack(
        [np.tile([5, 900, 77], (SYMBOLS, 1)), np.arange(SYMBOLS)]
    )
    log_probs = (
        random_network()
        .log_probabilities(sequences.ravel(), np.arange(SYMBOLS + 1) * 4)
        .reshape(-1, 4)
    )
    assert np.exp(log_probs[:, 3]).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(log_probs[:, :3], axis=0).max() < 1e-5


def test_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    parameters = random_network().parameters
    context = rng.integers(0, 9, (2, 32, 4))
    targets = rng.integers(0, 9, (2, 32))
    is_token = rng.random((2, 32)) < 0.8
    shared_ids = rng.integers(SYMBOLS + 1, SYMBOLS + 20, (2, 17))

    def loss(weights):
        predicted = log_bilinear._predict(weights, context)[1]
        target_scores = (predicted * weights[SYMBOLS + 1 + targets]).sum(
            axis=2, keepdims=True
        )
        logits = np.concatenate(
            [target_scores, predicted @ weights[shared_ids].swapaxes(1, 2)], axis=2
        ) - math.log(8)
        return np.logaddexp(0, logits * ([-1, -1] + [1] * 16))[is_token].sum()

    direction = rng.normal(size=parameters.shape)
    numerical_derivative = (
        loss(parameters + 1e-6 * direction) - loss(parameters - 1e-6 * direction)
    ) / 2e-6
    gradient = log_bilinear._contrastive_gradient(
        parameters, context, targets, is_token, shared_ids
    )
    assert (gradient * direction).sum() == pytest.approx(numerical_derivative, rel=1e-3)


def test_model_learns_word_order(spark):
    words = [f"w{n}" for n in range(40)]
    scorer = TextScorer.fit(
        documents(spark, [(n, " ".join(words * (10 + n % 30))) for n in range(300)])
    )
    scored_rows = rows(
        scorer.score(
            documents(spark, enumerate([" ".join(words), " ".join(words[::-1])]))
        )
    )
    (*_, base_score, in_order_score), (*_, reversed_base_score, reversed_score) = (
        scored_rows
    )
    assert (
        base_score == pytest.approx(reversed_base_score)
        and in_order_score > base_score / 2 > reversed_score
    )


def test_unseen_word_scores_lowest_among_rare_words_with_same_suffix(spark):
    frequent_words = " ".join(f"w{n}" for n in range(SYMBOLS))
    scorer = TextScorer.fit(
        documents(spark, enumerate([frequent_words] * 3 + ["walking walking talking"])),
        phases=1,
    )
    scored_rows = rows(
        scorer.score(documents(spark, enumerate(["walking", "talking", "balking"]))),
        "doc_id",
        "score",
    )
    assert [
        10 ** (score - scored_rows[-1][1]) for _, score in scored_rows
    ] == pytest.approx([3, 2, 1], rel=1e-4)


def test_edge_case_counts_are_exact_and_join_and_broadcast_scores_match(spark):
    train_records = [*edge_case_documents(), (30, "x" * 500)]
    records = [
        *train_records,
        (31, f"{generate_text('held out', 500)} unseen {'y' * 500}"),
    ]
    join_rows, broadcast_rows = (
        rows(
            TextScorer.fit(documents(spark, train_records), 1, max_common).score(
                documents(spark, records)
            )
        )
        for max_common in (7_000, 250_000)
    )
    assert_same_rows(
        [row[:4] for row in join_rows],
        sort_records(unigram_scores(train_records, records)),
    )
    assert [row[4] for row in join_rows] == pytest.approx(
        [row[4] for row in broadcast_rows], rel=1e-5
    )
    assert all(-math.inf < row[4] < 0 for row in join_rows)


def test_skewed_long_token_is_salted_and_counted_exactly(spark, no_broadcasts):
    records = [(n, f"w{n % 7} " + f"{'x' * 100} " * 1_000) for n in range(100)]
    scores_df = TextScorer.fit(documents(spark, records), phases=1).score(
        documents(spark, records)
    )
    assert "_salt" in physical_plan(scores_df)
    assert_same_rows(
        [row[:4] for row in rows(scores_df)],
        sort_records(unigram_scores(records, records)),
    )


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    scorer = TextScorer.fit(documents(spark, []), phases=1)
    ((*unigram_fields, score),) = rows(
        scorer.score(documents(spark, [(1, "two words")]))
    )
    assert (
        unigram_fields == [1, 3, 0, 0.0]
        and -math.inf < score < 0
        and scorer.train_tokens == 0
    )
    assert rows(scorer.score(documents(spark, []))) == []


def test_query_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    sums = [F.sum(name) for name in ("n_tokens", "n_known", "base_score", "score")]
    folds_df = (
        queries.language_model_scores(spark, sample_dir)
        .groupBy("held_out", "train_tokens")
        .agg(*sums)
    )
    (_, train_tokens, n_tokens, n_known, _, _), (*_, base_score, score) = rows(folds_df)
    assert train_tokens == n_tokens == n_known
    assert base_score < 1.05 * score
