"""Graph algorithms whose number of joins grows logarithmically with path length.

Each iteration is materialized to shared storage to truncate the query plan and tolerate executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cupel.operators.joins import lookup_join
from cupel.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its ``component``, given undirected edges (``a``, ``b``).

    A component is identified by one of its nodes. Each iteration merges every node into the neighbour with the
    smallest hash, which shrinks any graph by a constant fraction on average (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    edges = materialize(_normalize_edges(edges))
    contractions: list[DataFrame] = []
    while not contractions or not edges.isEmpty():
        leaders = _choose_leaders(edges, seed=len(contractions))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            edges = (
                lookup_join(edges, leaders.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges = materialize(_normalize_edges(edges))

    components = contractions.pop().toDF("node", "component")
    for leaders in reversed(contractions):
        joined = lookup_join(leaders, components.toDF("leader", "component"), "leader")
        components = materialize(
            joined.select("node", coalesce("component", "leader").alias("component"))
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    priority = {name: xxhash64(lit(seed), name) for name in ("a", "b", "leader")}
    edge_leader = when(priority["a"] <= priority["b"], col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), edge_leader.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", priority["leader"]).alias("leader")
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each node's ``root`` and its distance in ``hops``, given one row per ``node`` with its ``parent``.

    A root is a node whose parent is null or not itself a node. Root and hops are null for a node whose path
    leads into a cycle. Uses pointer jumping, so each iteration doubles the distance covered.
    """
    nodes = edges.select(col("node").alias("parent"), lit(True).alias("linked"))
    is_root = col("linked").isNull()
    paths = materialize(
        lookup_join(edges, nodes, "parent").select(
            "node",
            when(is_root, col("node")).otherwise(col("parent")).alias("reached"),
            when(is_root, 0).otherwise(1).cast("long").alias("hops"),
            is_root.alias("arrived"),
        )
    )
    # Each iteration resolves at least one path, until only paths that lead into cycles remain.
    unresolved_count = paths.filter(~col("arrived")).count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        next_paths = paths.toDF("reached", "next_reached", "next_hops", "next_arrived")
        extended = lookup_join(
            paths.filter(~col("arrived")), next_paths, "reached"
        ).select("node", "next_reached", col("hops") + col("next_hops"), "next_arrived")
        paths = materialize(paths.filter("arrived").union(extended))
        unresolved_count, previous_count = (
            paths.filter(~col("arrived")).count(),
            unresolved_count,
        )

    reached_root = col("arrived")
    return paths.select(
        "node",
        when(reached_root, col("reached")).alias("root"),
        when(reached_root, col("hops")).alias("hops"),
    )


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure as (``node``, ``ancestor``), given one row per ``node`` with its ``parent``.

    Parents that are not nodes are ignored, and a node in a cycle is its own ancestor. Each iteration doubles
    the distance covered.
    """
    valid_edges = lookup_join(
        edges, edges.select(col("node").alias("parent")), "parent", "left_semi"
    )
    pairs = materialize(
        valid_edges.select(
            "node", col("parent").alias("ancestor"), lit(1).alias("hops")
        )
    )
    max_hops = 1
    while not (frontier := pairs.filter(col("hops") == max_hops)).isEmpty():
        intermediates = frontier.select("node", col("ancestor").alias("stop"))
        next_pairs = lookup_join(
            intermediates, pairs.withColumnRenamed("node", "stop"), "stop", "inner"
        )
        extended = pairs.union(
            next_pairs.select("node", "ancestor", col("hops") + max_hops)
        )
        pairs = materialize(
            extended.groupBy("node", "ancestor").agg(F.min("hops").alias("hops"))
        )
        max_hops *= 2
    return pairs.drop("hops")
