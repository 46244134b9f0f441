import math

import numpy as np
from pyspark.sql.functions import col, floor

from cupel.llm import grid_join, queries, sql
from cupel.llm.grid_join import Grid, find_embedding_duplicates
from tests.llm.support import documents, connected_component_labels
from tests.support import assert_matches_sql, frame, sort_records, rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def table(spark, matrix):
    return documents(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)


def cosine_similarity_matrix(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def test_links_and_components_match_brute_force_on_skewed_data(spark, no_broadcasts):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(800, 8)) * rng.uniform(0.1, 9, (800, 1))
    matrix = np.vstack(
        [random_vectors, 1 + rng.normal(0, 0.3, (400, 8)), random_vectors[[3] * 50]]
    )
    adjacency = (cosine_similarity_matrix(matrix) >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    labels = connected_component_labels(
        range(len(matrix)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (n, count, labels[n], labels[n] == n)
        for n, count in enumerate(adjacency.sum(axis=1))
    ]
    for block_rows in (64, 4_096):
        assert (
            rows(find_embedding_duplicates(table(spark, matrix), block_rows=block_rows))
            == expected
        )


def test_prunes_most_block_pairs_on_low_rank_data_without_missing_links(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3_000, 3)) @ np.linalg.qr(rng.normal(size=(32, 3))).Q.T
    vectors = table(spark, matrix).select("vec_id", "embedding")
    grid = Grid.fit(vectors, min_cosine=0.98, axes=4)
    points = grid.sort(vectors).withColumn("block", floor(col("rank") / 50))
    blocks = np.array([block for _, block in rows(points, "vec_id", "block")])
    required_pairs = {
        tuple(pair)
        for pair in np.sort(
            blocks[np.argwhere(cosine_similarity_matrix(matrix) >= 0.98)]
        ).tolist()
    }
    candidate_pairs = rows(grid.close_blocks(points))
    assert np.bincount(blocks).tolist() == [50] * 60
    assert required_pairs <= set(candidate_pairs) and len(set(candidate_pairs)) == len(
        candidate_pairs
    ) < 0.4 * math.comb(61, 2)


def test_interval_join_prunes_distant_intervals_within_task(spark, monkeypatch):
    compared_pairs = []
    monkeypatch.setattr(grid_join, "_LEAF_ROWS", 2)
    monkeypatch.setattr(
        grid_join._IntervalJoin,
        "_compare",
        lambda _, *pair: compared_pairs.append(pair),
    )
    vectors = (
        table(spark, np.array([[1, 0], [1, 0.1], [-1, 0], [-1, 0.1]]))
        .toArrow()
        .sort_by("vec_id")
    )
    join = grid_join._IntervalJoin(
        Grid(np.eye(2), 0.9), vectors["embedding"].combine_chunks(), np.ones(4)
    )
    join.run(slice(0, 4), slice(0, 4))
    assert compared_pairs == [(slice(0, 2), slice(0, 2)), (slice(2, 4), slice(2, 4))]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    expected_by_record = {
        (20, (1.0, 0.0)): (4, 20),
        (21, (1e300, 1e-300)): (4, 20),
        (22, (1e-300, 0.0)): (4, 20),
        (23, (2.0, 0.1)): (4, 20),
        (24, (1.0, 0.0, 0.0)): (0, 24),
        (None, (1.0, 0.0)): (0, None),
        (22, (0.0, 1.0)): (1, 20),
        (25, (0.0, 3.0)): (1, 20),
        (26, (1.0,) * 1_100): (1, 26),
        (27, (1.0,) * 1_099 + (0.0,)): (1, 26),
    }
    valid_records = [*expected_by_record, (23, (2.0, 0.1))]
    result = find_embedding_duplicates(
        documents(spark, [*enumerate(invalid_vectors), *valid_records], VECTOR_SCHEMA)
    )
    expected = [(n, 0, n) for n in range(len(invalid_vectors))] + [
        (row[0], *expected_by_record[row]) for row in valid_records
    ]
    assert rows(result) == sort_records((*row, row[0] == row[2]) for row in expected)


def test_threshold_is_inclusive_in_double_precision(spark):
    matrix = np.array([[1, 0], [4, 3], [4, -3.000000001]])
    assert rows(
        find_embedding_duplicates(table(spark, matrix), 0.8), "vec_id", "n_links"
    ) == [(0, 1), (1, 1), (2, 0)]


def test_empty_input_has_no_groups(spark):
    assert rows(find_embedding_duplicates(frame(spark, VECTOR_SCHEMA, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.embedding_near_duplicates(spark, sample_dir),
        sample_dir,
        sql.EMBEDDING_GROUPS,
    )
