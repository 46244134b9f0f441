import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import queries, set_links, sql
from cupel.llm.components import EDGE_SCHEMA, connected_components
from cupel.llm.minmax_hash import MinMaxHash
from cupel.llm.texts import split_words
from cupel.operators import joins
from cupel.session import settings as spark_settings
from tests.llm.support import (
    documents,
    edge_case_documents,
    generate_text,
    connected_component_labels,
    extract_words,
)
from tests.support import assert_matches_sql, frame, sort_records, rows


def shingles(text):
    words = extract_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_duplicates(texts, threshold):
    sets = list(map(shingles, texts))
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    labels = connected_component_labels(range(len(sets)), edges)
    return [
        (n, len(shingle_set), labels[n], labels[n] == n)
        for n, shingle_set in enumerate(sets)
    ]


def apply_random_edits(text, seed, num_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aAbé \n\x0b\x1c\xa0", max_size=25) | st.none(), max_size=4))
def test_hashing_preserves_shingle_overlap(texts):
    hashes, offsets = split_words(
        pa.array([None, *texts], pa.string())[1:]
    ).shingle_sets(5)
    hashed_shingles = [hashes[start:end].tolist() for start, end in pairwise(offsets)]
    assert list(map(len, hashed_shingles)) == [len(shingles(text)) for text in texts]
    for a, b in combinations(range(len(texts)), 2):
        assert len(set(hashed_shingles[a]) & set(hashed_shingles[b])) == len(
            shingles(texts[a]) & shingles(texts[b])
        )


def test_min_and_max_hashes_each_estimate_jaccard_and_together_halve_variance():
    hasher = MinMaxHash()
    elements = np.random.default_rng(1).integers(0, 2**63, (600, 50), np.uint64)
    offsets = np.arange(601) * 40
    signature_matches = hasher.signatures(
        elements[:, :40].ravel(), offsets
    ) == hasher.signatures(elements[:, 10:].ravel(), offsets)
    min_hash_estimates, max_hash_estimates = (
        signature_matches.reshape(600, 2, hasher.permutations).mean(axis=2).T
    )
    assert [min_hash_estimates.mean(), max_hash_estimates.mean()] == pytest.approx(
        [0.6, 0.6], abs=0.01
    )
    assert signature_matches.mean(axis=1).var() < 0.6 * min_hash_estimates.var()


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    # Each text has 37 shingles and shares 34 with the next (Jaccard similarity 0.85). The last shares 33 with the first.
    texts = [make_numbered_words(start, start + 41) for start in (6, 3, 0, 10)]
    groups = MinMaxHash(threshold=0.85).groups(documents(spark, list(enumerate(texts))))
    assert rows(groups) == [
        (0, 37, 0, True),
        (1, 37, 0, False),
        (2, 37, 0, False),
        (3, 37, 3, True),
    ]


def test_groups_spanning_many_chunks_match_brute_force(spark, no_broadcasts):
    original = generate_text("original", 120)
    passage = generate_text("passage", 100)
    texts = [apply_random_edits(original, seed, 1 + seed % 5) for seed in range(90)] + [
        apply_random_edits(original, 4, 5).upper()
    ] * 60
    texts += [
        f"{passage} {generate_text(seed // 2, 16)} end{seed}" for seed in range(60)
    ]
    groups = MinMaxHash(chunk_elements=10_000).groups(
        documents(spark, list(enumerate(texts)))
    )
    expected = brute_force_near_duplicates(texts, Fraction(4, 5))
    assert rows(groups) == expected
    assert 40 < sum(is_kept for *_, is_kept in expected) < 110


def test_sets_that_only_share_boilerplate_are_not_paired_across_chunks(
    spark, monkeypatch
):
    candidate_counts = []
    original_straggler_tiles = set_links._straggler_tiles

    def record_candidate_count(candidates_df, chunk_elements):
        candidate_counts.append(candidates_df.count())
        return original_straggler_tiles(candidates_df, chunk_elements)

    monkeypatch.setattr(set_links, "_straggler_tiles", record_candidate_count)
    records = [
        (
            n,
            f"{generate_text('passage', 100)} {make_numbered_words(30 * n, 30 * n + 30)}",
        )
        for n in range(100)
    ]
    assert (
        MinMaxHash(chunk_elements=10_000)
        .groups(documents(spark, records))
        .filter("kept")
        .count()
        == 100
    )
    assert candidate_counts == [0]


def test_handles_edge_case_documents(spark, monkeypatch):
    null_id_text = edge_case_documents()[5][1]
    long_text = edge_case_documents()[-1][1]
    records = [
        *edge_case_documents(),
        (9, "WORD"),
        (10, null_id_text),
        (11, apply_random_edits(long_text, 0, 20)),
        (12, generate_text("other", 30)),
    ]
    duplicate_to_canonical = {9: 4, 11: -(2**63), 12: 8}
    input_df = documents(spark, records)
    expected = [
        (
            n,
            len(shingles(text)),
            duplicate_to_canonical.get(n, n),
            n not in duplicate_to_canonical,
        )
        for n, text in records
    ]
    assert rows(MinMaxHash().groups(input_df)) == sort_records(expected)

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    deduplicated_df = MinMaxHash().drop_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert rows(
        deduplicated_df.filter("_salt = 'extra'"), "doc_id", "text"
    ) == sort_records({r for r in records if r[0] not in duplicate_to_canonical})


def test_empty_input_has_no_groups(spark):
    assert rows(MinMaxHash().groups(documents(spark, []))) == []


def test_connected_components_merges_long_chain_across_partitions(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*pairwise(chain), (100, 100), *[(1_000, leaf) for leaf in range(200, 250)]]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        components_df = connected_components(frame(spark, EDGE_SCHEMA, edges))
    assert rows(components_df) == [(n, 0) for n in range(1, 60)] + [
        (n, 200) for n in (*range(201, 250), 1_000)
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.text_near_duplicates(spark, sample_dir), sample_dir, sql.TEXT_GROUPS
    )
