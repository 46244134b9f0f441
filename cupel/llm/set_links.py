"""Exact Jaccard similarity edges within candidate groups of any size.

Each group is hash-partitioned into task-sized chunks, whose sets are compared with each other and the group's pivot.
This fully resolves small groups and merges large groups of duplicates. A large group then consists of its largest
component and the sets outside it (stragglers). Stragglers that share too few elements with other components cannot
match them and are pruned, which eliminates documents that only share boilerplate. The rest are compared with every
chunk of their group, two chunks per task.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from cupel.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    spanning_forest,
    with_component,
)
from cupel.llm.tasks import WIDE_SLICE_BYTES, Batches, map_batches, map_groups
from cupel.llm.texts import to_binary_array, to_byte_buffer, run_start_mask
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import materialize

CHUNK_ELEMENTS = 1 << 18

# Per-set overhead in elements, so that the chunk size also bounds the number of sets per chunk.
_SET_OVERHEAD = 1_024
_COLUMNS_PER_PRODUCT = 2_048


def cluster_candidate_groups(
    members: DataFrame,
    sets: DataFrame,
    known_edges: DataFrame,
    threshold: float,
    chunk_elements: int = CHUNK_ELEMENTS,
) -> DataFrame:
    """Return the connected components of ``known_edges`` plus all within-group pairs with similarity >= ``threshold``.

    ``members`` has one row (``set_key``, ``size``) per group member. Groups are keyed by ``pivot``, itself a set key.
    ``sets`` maps each key to its ``node`` and distinct ``elements``, packed as 64-bit integers. All inputs should be
    materialized.
    """
    min_jaccard = Fraction(str(threshold))
    chunks = members.groupBy("pivot").agg(
        _chunk_count(_total_set_weight(chunk_elements), chunk_elements).alias("chunks")
    )
    large_groups = materialize(chunks.filter(col("chunks") > 1))
    num_large_groups = large_groups.count()

    chunked = lookup_join(
        members, large_groups, "pivot", dimension_rows=num_large_groups
    ).fillna({"chunks": 1})
    tiles = when(col("set_key") == col("pivot"), _index_range(col("chunks"))).otherwise(
        array(_assign_chunk("chunks"))
    )
    edges = _find_tile_edges(
        chunked.select("pivot", "set_key", explode(tiles).alias("tile")),
        sets,
        min_jaccard,
    )
    forest = connected_components(known_edges.union(edges))
    if not num_large_groups:
        return forest

    unresolved_members = lookup_join(
        members, large_groups, "pivot", "left_semi", num_large_groups
    )
    candidates = _find_link_candidates(
        unresolved_members, sets, forest, min_jaccard, chunk_elements
    )
    edges = _find_tile_edges(
        _straggler_tiles(candidates, chunk_elements), sets, min_jaccard
    )
    return connected_components(forest.union(edges))


def _total_set_weight(chunk_elements: int) -> Column:
    """Sum set sizes plus overhead, capped per set: sets are never split, so a huge one would only add empty chunks."""
    return F.sum(F.least(col("size") + _SET_OVERHEAD, lit(chunk_elements // 2)))


def _chunk_count(weight: Column, chunk_elements: int) -> Column:
    return ceil(weight / chunk_elements)


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _assign_chunk(chunks: str) -> Column:
    return pmod(xxhash64("pivot", "set_key"), col(chunks))


def _find_tile_edges(tiles: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        elements, sizes = _unpack_sets(tile["elements"].combine_chunks())
        intersections = _intersection_sizes(elements, sizes)
        is_similar = (
            intersections * least.denominator
            >= (sizes[:, None] + sizes - intersections) * least.numerator
        )
        return spanning_forest(
            tile["node"].to_numpy(), *np.nonzero(np.triu(is_similar, 1))
        )

    return materialize(
        map_groups(
            tiles.join(sets, "set_key").groupBy("pivot", "tile"),
            find_edges,
            EDGE_SCHEMA,
        )
    )


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from incidence matrix products. Only off-diagonal entries are valid."""
    order = np.argsort(elements)
    order = order[_count_occurrences(elements[order]) > 1]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    block_ids, columns = np.divmod(
        np.cumsum(run_start_mask(elements[order])) - 1, _COLUMNS_PER_PRODUCT
    )
    intersections = np.zeros((len(sizes), len(sizes)))
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(block_ids)), len(order)]
    ):
        incidence = np.zeros((len(sizes), columns[end - 1] + 1), np.float32)
        incidence[set_indices[start:end], columns[start:end]] = 1
        intersections += incidence @ incidence.T
    return intersections


def _find_link_candidates(
    members: DataFrame,
    sets: DataFrame,
    forest: DataFrame,
    least: Fraction,
    chunk_elements: int,
) -> DataFrame:
    """Return the members that could still match a set in another component, with their ``component_id``."""
    sizes = members.select("set_key", "size").distinct()
    labelled = materialize(with_component(sets.join(sizes, "set_key"), "node", forest))
    num_shards = labelled.agg(_chunk_count(F.sum("size"), chunk_elements)).first()[0]
    overlap_bounds = _estimate_shared_elements(
        labelled.select("component_id", "elements"), num_shards
    )
    joined = lookup_join(
        labelled.select("set_key", "size", "component_id"),
        overlap_bounds,
        "component_id",
        "inner",
    )
    candidates = joined.filter(
        col("held_elsewhere") * least.denominator >= col("size") * least.numerator
    )
    return materialize(
        members.join(candidates.select("set_key", "component_id"), "set_key")
    )


def _estimate_shared_elements(sets: DataFrame, shards: int) -> DataFrame:
    """Compute an upper bound on the number of elements each component shares with other components."""

    def partition_elements(batches: Batches) -> Batches:
        for batch in batches:
            elements, sizes = _unpack_sets(batch["elements"])
            elements, components = _distinct_pairs(
                elements, np.repeat(batch["component_id"].to_numpy(), sizes)
            )
            # Two components prove that an element is shared, so a frequent element's remaining components
            # can be sent together to any shard.
            is_overflow = _count_occurrences(elements) >= 4
            is_overflow[:2] = False
            is_overflow[2:] &= elements[2:] == elements[:-2]
            shard_ids = np.where(is_overflow, elements.sum(), elements) % shards
            order = np.argsort(shard_ids)
            offsets = np.append(
                np.flatnonzero(run_start_mask(shard_ids[order])), len(order)
            )
            packed = [
                to_binary_array(values[order], offsets).cast(pa.binary())
                for values in (elements, components)
            ]
            yield pa.record_batch(
                [shard_ids[order[offsets[:-1]]], *packed],
                ["shard", "elements", "holders"],
            )

    def count_shared_elements(shard: pa.Table) -> pa.Table:
        pairs = [
            _unpack_sets(shard[name].combine_chunks())[0]
            for name in ("elements", "holders")
        ]
        elements, components = _distinct_pairs(*pairs)
        shared_counts = np.unique(
            components[_count_occurrences(elements) > 1], return_counts=True
        )
        return pa.table(list(shared_counts), ["component_id", "shared"])

    sharded = map_batches(
        sets,
        partition_elements,
        "shard long, elements binary, holders binary",
        "elements",
        WIDE_SLICE_BYTES,
    )
    counts = map_groups(
        sharded.groupBy("shard"),
        count_shared_elements,
        "component_id long, shared long",
    )
    return counts.groupBy("component_id").agg(F.sum("shared").alias("held_elsewhere"))


def _straggler_tiles(contenders: DataFrame, chunk_elements: int) -> DataFrame:
    """Pair each straggler chunk with every other chunk in its group, skipping pairs within the largest component."""
    weights = contenders.groupBy("pivot", "component_id").agg(
        _total_set_weight(chunk_elements).alias("weight")
    )
    layouts = weights.groupBy("pivot").agg(
        F.max(struct("weight", "component_id"))["component_id"].alias("main"),
        _chunk_count(F.max("weight"), chunk_elements).alias("main_chunks"),
        _chunk_count(F.sum("weight") - F.max("weight"), chunk_elements).alias(
            "side_chunks"
        ),
    )
    is_main = col("component_id") == col("main")
    side_chunks = col("side_chunks")
    chunk_pairs = lookup_join(
        contenders, layouts.filter(side_chunks > 0), "pivot", "inner"
    ).select(
        "pivot",
        "set_key",
        when(is_main, side_chunks + _assign_chunk("main_chunks"))
        .otherwise(_assign_chunk("side_chunks"))
        .alias("own"),
        explode(
            _index_range(side_chunks + when(is_main, 0).otherwise(col("main_chunks")))
        ).alias("other"),
    )
    tile = shiftleft(F.least("own", "other"), 32) + greatest("own", "other")
    return chunk_pairs.filter(col("own") != col("other")).select(
        "pivot", "set_key", tile.alias("tile")
    )


def _unpack_sets(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(packed)
    return data.view(np.int64), np.diff(offsets) // 8


def _distinct_pairs(
    elements: np.ndarray, components: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((components, elements))
    order = order[run_start_mask(elements[order]) | run_start_mask(components[order])]
    return elements[order], components[order]


def _count_occurrences(sorted_values: np.ndarray) -> np.ndarray:
    """Return the frequency of the value at each position of a sorted array."""
    run_ids = np.cumsum(run_start_mask(sorted_values))
    return np.bincount(run_ids)[run_ids]
