"""Compare the skew-safe operators with plain Python on inputs where one key holds at least a third of the rows."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from cupel.operators import windows
from cupel.operators.graphs import find_ancestors, find_roots, connected_components
from cupel.operators.joins import lookup_join, orphans
from cupel.operators.latest import latest_per_key
from cupel.operators.ordering import as_of_join, exact_median, rank_descending
from cupel.operators.series import fill_missing_days
from cupel.operators.windows import (
    Lead,
    GroupSum,
    Lag,
    RunningMax,
    RunningSum,
    SplitWindow,
)
from cupel.session import settings
from tests.support import frame, sort_records, physical_plan, rows


@pytest.fixture
def tiny_pieces(monkeypatch):
    monkeypatch.setattr(windows, "PIECE_ROWS", 10)


@pytest.fixture
def fixed_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def largest_task_share(df):
    counts = [count for _, count in rows(df.groupBy(spark_partition_id()).count())]
    return max(counts) / sum(counts)


def make_skewed_df(spark, hot_key):
    return spark.range(400_000, numPartitions=32).select(
        "id",
        when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 1000).alias("key"),
    )


def test_latest_per_key_deduplicates_ties_and_treats_null_as_a_key(spark):
    records = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", 2, None),
        (None, 1, "x"),
        (None, 3, "y"),
    ]
    latest = latest_per_key(
        frame(spark, "key string, n int, value string", records), ["key"], ["n"]
    )
    assert rows(latest) == [(None, 3, "y"), ("a", 2, None)]


@pytest.mark.parametrize("seed", range(3))
def test_split_window_matches_single_pass_per_group(spark, tiny_pieces, seed):
    choice = random.Random(seed).choice
    records = [
        (choice(["hot", "hot", None, *"abcd"]), n, choice([None, None, *range(9)]))
        for n in range(400)
    ]
    source = frame(spark, "key string, n int, value int", records)
    result = SplitWindow(source, ["key"], ["n"]).add(
        source,
        before=Lag("value"),
        after=Lead("value"),
        reached=RunningSum("n"),
        peak=RunningMax("value"),
        total=GroupSum("n"),
    )

    def null_safe_max(left, right):
        return max(
            (value for value in (left, right) if value is not None), default=None
        )

    expected = []
    for key in {record[0] for record in records}:
        keys, numbers, values = zip(*[record for record in records if record[0] == key])
        lag_and_lead = [None, *values[:-1]], [*values[1:], None]
        aggregates = (
            accumulate(numbers),
            accumulate(values, null_safe_max),
            [sum(numbers)] * len(keys),
        )
        expected += zip(keys, numbers, values, *lag_and_lead, *aggregates)
    assert rows(result) == sort_records(expected)


def test_split_window_distributes_hot_key_across_tasks(
    spark, fixed_partitions, monkeypatch
):
    monkeypatch.setattr(windows, "PIECE_ROWS", 10_000)
    source = make_skewed_df(spark, 7)
    result = SplitWindow(source, ["key"], ["id"]).add(source, before=Lag("id"))
    assert largest_task_share(result.filter("before IS NOT NULL")) < 0.3


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_distributes_hot_key_without_broadcast(
    spark, no_broadcasts, fixed_partitions, hot_key
):
    facts = make_skewed_df(spark, hot_key)
    dimension = spark.range(500).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    joined = lookup_join(facts, dimension, "key")
    assert "Broadcast" not in physical_plan(joined)
    assert largest_task_share(joined) < 0.3
    expected = facts.join(dimension, "key", "left")
    assert rows(joined.groupBy("key", "double").sum("id")) == rows(
        expected.groupBy("key", "double").sum("id")
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_orphans_include_null_keys_and_duplicates(spark, threshold):
    children = frame(spark, "n int, parent int", [(0, 1), (1, 2), (1, 2), (2, None)])
    parents = frame(spark, "id long", [(1,), (1,), (None,)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert rows(orphans(children, "parent", parents, "id")) == [
            (1, 2),
            (1, 2),
            (2, None),
        ]


def test_rank_descending_gives_ties_the_same_rank(spark, tiny_pieces):
    values = [0] * 100 + random.Random(0).choices(range(-60, 60), k=200)
    ranked = rank_descending(frame(spark, "value int", zip(values)), "value", "rank")
    assert rows(ranked) == sorted(
        (value, 1 + sum(other > value for other in values)) for value in values
    )


def test_exact_median(spark, tiny_pieces):
    choice = random.Random(0).choice
    records = [
        (choice([0] * 15 + [*range(30)]), choice([None, 5, 5, *range(40)]))
        for _ in range(400)
    ]
    groups = defaultdict(list)
    for key, value in records:
        groups[key] += [] if value is None else [value]
    medians = exact_median(
        frame(spark, "key int, value int", records), ["key"], "value", "median"
    )
    assert rows(medians) == sorted(
        (key, statistics.median(values)) for key, values in groups.items() if values
    )


def test_as_of_join_selects_highest_eligible_version_not_most_recent(
    spark, tiny_pieces
):
    choice = random.Random(0).choice
    keys = [1, 1, 1, 2, 3, None]
    times = [None, *range(20), *[7] * 10]
    facts = [(n, choice([*keys, 4]), choice(times)) for n in range(200)]
    versions = [(choice(keys), choice(times), choice(range(1000))) for _ in range(80)]
    joined = as_of_join(
        frame(spark, "n int, key int, time int", facts),
        frame(spark, "key int, time int, version int", versions),
        *("key", "time", "version", "n"),
    )

    def get_version_as_of(key, time):
        eligible = [
            version
            for k, t, version in versions
            if None not in (key, time, t) and k == key and t <= time
        ]
        return max(eligible, default=None)

    assert rows(joined) == [
        (n, key, time, get_version_as_of(key, time)) for n, key, time in facts
    ]


def test_fill_missing_days_stays_within_group_date_range(spark):
    feb_28 = date(2024, 2, 28)
    feb_29 = date(2024, 2, 29)
    mar_1 = date(2024, 3, 1)
    records = [("a", feb_28, 1), ("a", mar_1, 2), ("b", feb_29, 3), ("b", None, 4)]
    filled = fill_missing_days(
        frame(spark, "key string, day date, n int", records), "day", ["key"]
    )
    assert rows(filled) == sort_records([*records, ("a", feb_29, None)])


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(1000), 300)
    groups = [chain, range(2000, 2200), range(3000, 3005), [-1, -2]]
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, n) for n in groups[1]],
        (-1, -2),
        (-2, -1),
    ]
    edges += [(3000 + n, 3000 + (n + 1) % 5) for n in range(5)]
    nodes_by_component = defaultdict(list)
    for node, component in rows(
        connected_components(frame(spark, "a long, b long", edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, groups))


PARENTS = {
    0: None,
    **{n: n - 1 for n in range(1, 70)},
    100: 101,
    101: 102,
    102: 100,
    103: 102,
    110: 110,
    120: 404,
}


def get_ancestor_path(node):
    path = [node]
    while PARENTS[path[-1]] in PARENTS and Counter(path)[path[-1]] == 1:
        path.append(PARENTS[path[-1]])
    return path


def test_find_roots_handles_deep_chain_and_cycles(spark):
    paths = {node: get_ancestor_path(node) for node in PARENTS}
    expected = [
        (
            (node, path[-1], len(path) - 1)
            if len(set(path)) == len(path)
            else (node, None, None)
        )
        for node, path in paths.items()
    ]
    assert (
        rows(find_roots(frame(spark, "node long, parent long", PARENTS.items())))
        == expected
    )


def test_find_ancestors_handles_deep_chain_and_cycles(spark):
    expected = sorted(
        {
            (node, ancestor)
            for node in PARENTS
            for ancestor in get_ancestor_path(node)[1:]
        }
    )
    assert (
        rows(find_ancestors(frame(spark, "node long, parent long", PARENTS.items())))
        == expected
    )
