"""Cluster duplicates into connected components, each identified by its smallest id.

An edge table has the columns ``node`` and ``parent``. Tasks reduce their edges to one per node before any shuffle,
so the number of edges for a duplicate cluster is linear in its size.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cupel.llm.tasks import Batches, map_batches
from cupel.operators.joins import lookup_join
from cupel.session import shuffle_partitions
from cupel.sources.scratch import materialize

EDGE_SCHEMA = "node long, parent long"

_EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each node to its root, the smallest node in its component. Roots have no row.

    Alternates between union-find within each partition and pointer jumping from parents to grandparents, as in
    Kiveris et al., "Connected components in MapReduce and beyond", 2014. No step increases the edge count, and each
    is materialized to shared storage. ``edges`` is read twice, so materialize it first.
    """
    num_partitions = edges.count() // _EDGES_PER_TASK + 1
    repartition_args = (
        (num_partitions, "node")
        if num_partitions > shuffle_partitions(edges.sparkSession)
        else ("node",)
    )
    # Map-side reduction: regardless of a node's degree, each batch emits at most one edge from it, to a smaller node.
    edges = map_batches(
        edges.select("node", "parent"), _union_find_per_batch, EDGE_SCHEMA
    )
    while True:
        forest = materialize(
            map_batches(
                edges.repartition(*repartition_args), _union_find_partition, EDGE_SCHEMA
            )
        )
        endpoints = forest.union(forest.select("parent", lit(None)))
        node_stats = endpoints.groupBy("node").agg(
            F.min("parent").alias("above"), count("*").alias("mentions")
        )
        unconverged = node_stats.filter(
            col("above").isNotNull() & (col("mentions") > 1)
        )
        unconverged = materialize(
            unconverged.select(col("node").alias("parent"), "above")
        )
        if not (num_unconverged := unconverged.count()):
            return forest
        with_grandparents = lookup_join(
            forest, unconverged, "parent", dimension_rows=num_unconverged
        )
        edges = with_grandparents.select(
            "node", coalesce("above", "parent").alias("parent")
        )


def with_component(df: DataFrame, id_column: str, forest: DataFrame) -> DataFrame:
    """Add ``component_id`` from the output of ``connected_components``, and flag rows with that id as ``kept``."""
    component_lookup = forest.toDF(id_column, "component_id")
    component_id = coalesce("component_id", id_column)
    return lookup_join(
        df, component_lookup, id_column, dimension_rows=component_lookup.count()
    ).select(
        *df.columns,
        component_id.alias("component_id"),
        component_id.eqNullSafe(col(id_column)).alias("kept"),
    )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place. On entry and exit, ``roots`` maps each index to the smallest in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def spanning_forest(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return a minimal edge set with the same connectivity as the edges between ``ids[left]`` and ``ids[right]``."""
    nodes, node_indices = np.unique(ids, return_inverse=True)
    roots = np.arange(len(nodes))
    union_pairs(roots, node_indices[left], node_indices[right])
    return pa.table({"node": nodes, "parent": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _union_find_partition(batches: Iterable[pa.RecordBatch]) -> Batches:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["parent"].to_numpy()]
        )
        yield from spanning_forest(
            endpoints, *np.arange(len(endpoints)).reshape(2, len(edges))
        ).to_batches()


def _union_find_per_batch(batches: Batches) -> Batches:
    for batch in batches:
        yield from _union_find_partition([batch])
