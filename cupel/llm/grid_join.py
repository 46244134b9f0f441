"""Find near-duplicate embeddings with an exact epsilon grid order join (Böhm et al., "Epsilon grid order", 2001).

Unit vectors have a cosine similarity of at least ``c`` if and only if they lie within ``epsilon = sqrt(2 - 2c)``.
Vectors are projected onto their leading principal axes and sorted by grid cells of width epsilon, and the sorted
sequence is recursively self-joined. Projection never increases distance, so two intervals whose bounding boxes are
more than epsilon apart can be safely pruned. Spark prunes down to block pairs, and each task recurses from there.

Pruning effectiveness depends on the data. Vectors spread evenly over many dimensions allow little pruning, so the
work becomes quadratic, though each tile (pair of blocks) stays bounded in size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    exists,
    explode,
    expr,
    floor,
    forall,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cupel.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    union_pairs,
    with_component,
)
from cupel.llm.tasks import Batches, map_batches, map_groups, sum_over_partitions
from cupel.llm.texts import lengths_to_offsets
from cupel.operators.joins import lookup_join
from cupel.session import shuffle_partitions
from cupel.sources.scratch import materialize

# Fit the principal axes on at most this many leading coordinates to bound the size of the covariance matrix.
_MAX_FITTED_COORDINATES = 1_024

# Maximum number of vector elements per block, which bounds task memory.
_MAX_BLOCK_NUMBERS = 1 << 21
_TILES_PER_PARTITION = 4

_FAN_OUT = 16
_LEAF_ROWS = 512

# Allows for rounding error in bounding boxes and in the float32 dot products that select candidates for the exact test.
_TOLERANCE = 1e-3


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    axes: int = 16,
    block_rows: int | None = None,
) -> DataFrame:
    """Cluster vectors (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that id). Pairs are
    counted, never materialized, and identical vectors are deduplicated before comparison. ``axes`` and
    ``block_rows`` affect only performance.

    A vector that is null, empty, zero or has a null or non-finite element matches nothing. A row with a null id also
    matches nothing and gets a null component. Vectors of different dimensions never match. Duplicate rows match each
    other, and rows with the same id share a component. Other columns are ignored.
    """
    vec_id = col("vec_id").cast("long")
    is_valid = vec_id.isNotNull() & _is_finite_nonzero(col("embedding"))
    df = vectors.select(vec_id, when(is_valid, col("embedding")).alias("embedding"))
    distinct = (
        df.dropna()
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    distinct = materialize(distinct)

    grid = Grid.fit(distinct, min_cosine, axes)
    block_rows = block_rows or _choose_block_rows(distinct)
    points = grid.sort(distinct).withColumn("block", expr(f"rank div {block_rows}"))
    tile_blocks = grid.close_blocks(points).select(
        "*", explode(array_distinct(array("left", "right"))).alias("block")
    )
    tiles = points.drop("position").join(tile_blocks, "block").groupBy("left", "right")
    matches = materialize(
        map_groups(
            tiles,
            lambda tile: grid.join_tile(tile),
            f"rank long, links long, {EDGE_SCHEMA}",
        )
    )

    match_counts = points.join(
        matches.groupBy("rank").agg(F.sum("links").alias("links")), "rank", "left"
    )
    n_links = zeroifnull("links") + col("copies") - 1
    matched_vectors = match_counts.select(
        "embedding", col("node").alias("parent"), n_links.alias("n_links")
    ).filter("n_links > 0")
    df = materialize(lookup_join(df, matched_vectors, "embedding").drop("embedding"))
    forest = connected_components(
        matches.select("node", "parent").union(df.select("vec_id", "parent").dropna())
    )
    return with_component(
        df.select("vec_id", zeroifnull("n_links").alias("n_links")), "vec_id", forest
    )


def _choose_block_rows(vectors: DataFrame) -> int:
    """Choose the largest block size that keeps all tasks busy, since a block is shuffled once per pair it is in."""
    count, avg_dim = vectors.agg(F.count("*"), avg(size("embedding"))).first()
    num_blocks = math.sqrt(
        2 * _TILES_PER_PARTITION * shuffle_partitions(vectors.sparkSession)
    )
    return math.ceil(
        min(
            max(count / num_blocks, 4 * _LEAF_ROWS), _MAX_BLOCK_NUMBERS / (avg_dim or 1)
        )
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


@dataclass(frozen=True)
class Grid:
    """A grid over the orthonormal columns of ``axes``. Cell width is the maximum distance between matching vectors."""

    axes: np.ndarray
    min_cosine: float

    @classmethod
    def fit(cls, vectors: DataFrame, min_cosine: float, axes: int) -> "Grid":
        """Fit the leading principal axes (PCA) of the L2-normalized ``embedding`` vectors."""
        width = min(
            vectors.agg(F.max(size("embedding"))).first()[0] or 1,
            _MAX_FITTED_COORDINATES,
        )

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            augmented = np.column_stack(
                [_unit_vector_prefixes(batch["embedding"], width), np.ones(len(batch))]
            )
            return augmented.T @ augmented

        sums = sum_over_partitions(
            vectors.select("embedding"),
            lambda batches: map(compute_moments, batches),
            (width + 1,) * 2,
        )
        scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / max(
            sums[-1, -1], 1
        )
        return cls(
            np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :axes].copy(), min_cosine
        )

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine) + _TOLERANCE

    def positions(self, vectors: pa.Array) -> np.ndarray:
        """Project onto the axes, prepending a coordinate that puts vectors of different dimensions beyond any epsilon."""
        dims = pc.list_value_length(vectors).to_numpy()
        return np.column_stack(
            [3.0 * dims, _unit_vector_prefixes(vectors, len(self.axes)) @ self.axes]
        )

    def sort(self, vectors: DataFrame) -> DataFrame:
        """Add each vector's ``position`` and its zero-based ``rank`` in grid cell order."""

        def add_positions(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.append_column(
                    "position", pa.array(list(self.positions(batch["embedding"])))
                )

        projected = map_batches(
            vectors, add_positions, f"{vectors.schema.toDDL()}, position array<double>"
        )
        cells = transform(
            "position", lambda coordinate: floor(coordinate / self.epsilon)
        )
        # Add a hash to the sort key so that a skewed cell can be split across partitions.
        ordered = (
            projected.withColumn("cells", cells)
            .orderBy("cells", xxhash64("embedding"))
            .drop("cells")
        )
        rank_columns = {
            "part": spark_partition_id(),
            "rank": monotonically_increasing_id(),
        }
        ranked = materialize(ordered.withColumns(rank_columns))
        partition_stats = sorted(
            ranked.groupBy("part").agg(F.min("rank"), F.count("*")).collect()
        )
        starts = lengths_to_offsets([count for _, _, count in partition_stats]).tolist()
        offsets = [
            (partition_id, start - min_rank)
            for (partition_id, min_rank, _), start in zip(partition_stats, starts)
        ]
        with_offsets = ranked.join(
            broadcast(
                vectors.sparkSession.createDataFrame(offsets, "part int, shift long")
            ),
            "part",
        )
        return with_offsets.withColumn("rank", col("rank") + col("shift")).drop(
            "part", "shift"
        )

    def close_blocks(self, points: DataFrame) -> DataFrame:
        """Return the candidate block pairs (``left <= right``) that may contain a match.

        Starts from the whole sequence and splits only the interval pairs whose bounding boxes are within epsilon.
        """
        dimensions = range(self.axes.shape[1] + 1)

        def merge_boxes(boxes: DataFrame, interval: Column) -> DataFrame:
            low = array(*[F.min(col("low")[i]) for i in dimensions])
            high = array(*[F.max(col("high")[i]) for i in dimensions])
            return boxes.groupBy(interval.alias("interval")).agg(
                low.alias("low"), high.alias("high")
            )

        point_boxes = points.select(
            "block", col("position").alias("low"), col("position").alias("high")
        )
        block_boxes = materialize(merge_boxes(point_boxes, col("block")))
        gaps = [
            expr(
                f"greatest(left_low[{i}] - right_high[{i}], right_low[{i}] - left_high[{i}], 0)"
            )
            for i in dimensions
        ]
        is_close = sum(gap * gap for gap in gaps) <= self.epsilon**2

        pairs = points.sparkSession.sql("SELECT 0L, 0L").toDF("left", "right")
        for level in reversed(
            range(math.ceil(math.log(block_boxes.count() + 1, _FAN_OUT)))
        ):
            boxes = (
                merge_boxes(block_boxes, expr(f"`interval` div {_FAN_OUT**level}"))
                if level
                else block_boxes
            )
            for side in ("left", "right"):
                children = explode(
                    sequence(col(side) * _FAN_OUT, col(side) * _FAN_OUT + _FAN_OUT - 1)
                )
                pairs = pairs.withColumn(side, children).join(
                    boxes.toDF(side, f"{side}_low", f"{side}_high"), side
                )
            pairs = pairs.filter((col("left") <= col("right")) & is_close).select(
                "left", "right"
            )
            pairs = pairs.repartition("left", "right")
        return pairs

    def join_tile(self, tile: pa.Table) -> pa.Table:
        """Self-join one block or join two blocks, returning a row for each vector with at least one match."""
        tile = tile.sort_by("rank")
        left_block = tile["left"][0].as_py()
        is_diagonal = tile["left"][0] == tile["right"][0]
        dims = pc.list_value_length(tile["embedding"]).to_numpy()
        results = []
        for dim in np.unique(dims):
            rows = tile.filter(dims == dim)
            vectors = rows["embedding"].combine_chunks()
            nodes = rows["node"].to_numpy()
            join = _IntervalJoin(self, vectors, rows["copies"].to_numpy())
            left = slice(0, int((rows["block"].to_numpy() == left_block).sum()))
            join.run(left, left if is_diagonal else slice(left.stop, len(rows)))
            result = pa.table(
                {
                    "rank": rows["rank"],
                    "links": join.links,
                    "node": nodes,
                    "parent": nodes[join.roots],
                }
            )
            results.append(result.filter(join.links > 0))
        return pa.concat_tables(results)


class _IntervalJoin:
    """Joins sorted vectors of equal dimension, tracking match counts in ``links`` and component roots in ``roots``."""

    def __init__(self, grid: Grid, vectors: pa.Array, copies: np.ndarray):
        self._grid, self._copies = grid, copies
        self._positions = grid.positions(vectors)
        self._vectors = _to_scaled_matrix(vectors)
        self._squares = np.einsum("ij,ij->i", self._vectors, self._vectors)
        self._rough = (self._vectors / np.sqrt(self._squares)[:, None]).astype(
            np.float32
        )
        self.links = np.zeros(len(vectors), np.int64)
        self.roots = np.arange(len(vectors))

    def run(self, left: slice, right: slice) -> None:
        """Recursively join two intervals, which must be identical or disjoint."""
        shorter, longer = sorted(
            (left, right), key=lambda interval: interval.stop - interval.start
        )
        if shorter.start == shorter.stop or self._are_distant(left, right):
            return
        if longer.stop - longer.start <= _LEAF_ROWS:
            self._compare(left, right)
            return
        middle = (longer.start + longer.stop) // 2
        lower = slice(longer.start, middle)
        upper = slice(middle, longer.stop)
        pairs = (
            [(lower, lower), (lower, upper), (upper, upper)]
            if left == right
            else [(lower, shorter), (upper, shorter)]
        )
        for pair in pairs:
            self.run(*pair)

    def _are_distant(self, left: slice, right: slice) -> bool:
        left_pos = self._positions[left]
        right_pos = self._positions[right]
        gaps = np.maximum(
            left_pos.min(axis=0) - right_pos.max(axis=0),
            right_pos.min(axis=0) - left_pos.max(axis=0),
        ).clip(0)
        return gaps @ gaps > self._grid.epsilon**2

    def _compare(self, left: slice, right: slice) -> None:
        is_candidate = (
            self._rough[left] @ self._rough[right].T
            >= self._grid.min_cosine - _TOLERANCE
        )
        is_candidate = np.triu(is_candidate, 1) if left == right else is_candidate
        if not is_candidate.any():
            return
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        is_candidate = is_candidate[np.ix_(rows, columns)]
        rows = rows + left.start
        columns = columns + right.start
        dot_products = self._vectors[rows] @ self._vectors[columns].T
        cosines = dot_products / np.sqrt(
            np.outer(self._squares[rows], self._squares[columns])
        )
        is_match = is_candidate & (cosines >= self._grid.min_cosine)
        self.links[rows] += is_match @ self._copies[columns]
        self.links[columns] += self._copies[rows] @ is_match
        new_rows, new_columns = np.nonzero(
            is_match & (self.roots[rows, None] != self.roots[columns])
        )
        union_pairs(self.roots, rows[new_rows], columns[new_columns])


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-dimension vectors into a float64 matrix, scaling each by a power of two so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unit_vector_prefixes(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize each vector and return its first ``width`` coordinates, zero-padding shorter vectors."""
    dims = pc.list_value_length(vectors).to_numpy()
    prefixes = np.zeros((len(vectors), width))
    for dim in np.unique(dims):
        matrix = _to_scaled_matrix(vectors.filter(dims == dim))
        prefixes[dims == dim, :dim] = matrix[:, :width] / np.linalg.norm(
            matrix, axis=1, keepdims=True
        )
    return prefixes
