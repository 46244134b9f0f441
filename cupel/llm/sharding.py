"""Partition a table into shards, minimizing the largest shard without splitting any group.

Groups are ordered by hash, and a binary search finds the minimum capacity at which greedy packing fits within the
requested number of shards. The search never collects all groups. It runs on a histogram of key ranges and assumes
that a range can be split anywhere, which gives a lower bound on the capacity. Spark then refines the ranges that
contain a split point, until every split point lies between two groups, which proves that capacity feasible.
"""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from cupel.functions.text import column_named
from cupel.operators.joins import has_hot_key, lookup_join
from cupel.operators.ranges import Ranges
from cupel.sources.scratch import materialize, materialized

_KEY_BITS = 63
_BITS_PER_SPLIT = 9

# Split points shift slightly as the histogram is refined, so the adjacent ranges are refined as well.
_NEIGHBOUR_RANGES = 1


def assign_shards(
    df: DataFrame,
    group: Column,
    size: Column,
    row_id: Column,
    num_shards: int,
    num_stripes: int = 1_024,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard to each row.

    Rows with equal ``group`` values share a shard, and nulls form one group. A ``size`` that is null or below 1 counts
    as 1. Each shard is numbered in ``num_stripes`` buckets, hashed by group and ``row_id``, so no task holds a whole
    shard or group and slots don't depend on input partitioning. Duplicate rows get distinct slots, and are salted by
    input partition only if there is a hot key. With very few groups, the last shards may be empty.
    All columns are preserved, except that ``shard`` and ``slot`` are overwritten.
    """
    input_cols = map(column_named, df.drop("shard", "slot").columns)
    key = shiftrightunsigned(xxhash64(group), 64 - _KEY_BITS)
    exprs = [
        struct(*input_cols),
        key,
        greatest(size, lit(1)),
        xxhash64(key, row_id),
        spark_partition_id(),
    ]
    keyed = materialize(df.select(*exprs).toDF("row", "key", "size", "id", "task"))
    with materialized(keyed.groupBy("key").agg(F.sum("size").alias("size"))) as groups:
        plan = ShardPlan.of(groups, num_shards)

    salted_hash = xxhash64("id", when(has_hot_key(keyed, "id"), col("task")))
    stripe = col("shard").cast("long") * num_stripes + pmod(
        salted_hash, lit(num_stripes)
    )
    striped = plan.add_shard(keyed).withColumn("stripe", stripe)
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stripe")
    ) - col("count")
    stripe_offsets = (
        striped.groupBy("shard", "stripe")
        .count()
        .select("stripe", preceding_rows.alias("start"))
    )
    numbered = striped.withColumn(
        "number", row_number().over(Window.partitionBy("stripe").orderBy("id", "key"))
    )
    with_offsets = lookup_join(
        numbered, stripe_offsets, "stripe", dimension_rows=num_shards * num_stripes
    )
    return with_offsets.select(
        "row.*", "shard", (col("start") + col("number") - 1).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. A shard's files, read in name order, are sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


@dataclass(frozen=True)
class ShardPlan:
    """An assignment of group keys to shards.

    Each key in ``alone`` gets a dedicated shard, and ``cuts`` holds the boundary keys between the remaining shards.
    ``moved`` maps relocated groups to the keys they are ordered by.
    """

    alone: list[int]
    moved: dict[int, int]
    cuts: list[int]
    capacity: int

    @classmethod
    def of(cls, groups: DataFrame, num_shards: int) -> "ShardPlan":
        """Plan shards for groups with a unique 63-bit ``key`` and a positive ``size``.

        Groups larger than the average remaining shard get dedicated shards first. They would otherwise raise the
        capacity of all shards and leave the last ones empty. The next largest are moved away from likely boundaries.
        ``capacity`` is the minimum for the remaining groups in that order.
        """
        if num_shards < 1:
            raise ValueError(f"There must be at least one shard, not {num_shards}")
        remaining_size = groups.agg(F.sum("size")).first()[0] or 0
        oversized_keys: list[int] = []
        largest_groups = (
            groups.select("key", "size").orderBy(desc("size"), "key").take(num_shards)
        )
        for key, size in largest_groups:
            if size * (num_shards - len(oversized_keys)) > remaining_size:
                oversized_keys.append(key)
                remaining_size -= size

        key_overrides = _shard_midpoint_keys(
            dict(largest_groups[len(oversized_keys) :]), remaining_size
        )
        remaining = groups.filter(~col("key").isin(oversized_keys)).withColumn(
            "key", _ordering_key(key_overrides)
        )
        histogram = [_KeyRange(0, _KEY_BITS, remaining_size, True)]
        while True:
            offsets = list(accumulate((r.size for r in histogram), initial=0))
            capacity, split_points = _find_min_capacity(
                histogram, offsets, num_shards - len(oversized_keys)
            )
            range_indices = [bisect_right(offsets, point) - 1 for point in split_points]
            unaligned = [
                i for i, point in zip(range_indices, split_points) if point > offsets[i]
            ]
            if not unaligned:
                return cls(
                    oversized_keys,
                    key_overrides,
                    [histogram[i].first for i in range_indices],
                    capacity,
                )
            nearby = {
                r
                for i in unaligned
                for r in histogram[
                    max(i - _NEIGHBOUR_RANGES, 0) : i + _NEIGHBOUR_RANGES + 1
                ]
            }
            to_refine = {r for r in nearby if r.divisible}
            histogram = sorted(
                (set(histogram) - to_refine).union(
                    _split_key_ranges(remaining, to_refine)
                )
            )

    def add_shard(self, df: DataFrame) -> DataFrame:
        """Add a ``shard`` column based on each row's ``key``."""
        key_type = ArrayType(StructType().add("key", LongType()))
        key = struct(_ordering_key(self.moved).alias("key"))
        bucketed = Ranges(
            key, [{"key": boundary} for boundary in self.cuts], key_type
        ).numbered(df, "shard")
        dedicated_shard = (
            array_position(lit(self.alone).cast("array<long>"), col("key")) - 1
        )
        shard = when(dedicated_shard >= 0, dedicated_shard).otherwise(
            col("shard") + len(self.alone)
        )
        return bucketed.withColumn("shard", shard.cast("int"))


def _shard_midpoint_keys(sizes: dict[int, int], total_size: int) -> dict[int, int]:
    """Map each group to a new key at the midpoint of a different shard, assuming the other keys are uniform."""
    headrooms = [total_size - size * len(sizes) + 1 for size in sizes.values()]
    midpoints = (
        2 * end - headroom for end, headroom in zip(accumulate(headrooms), headrooms)
    )
    return dict(
        zip(
            sizes,
            ((midpoint << _KEY_BITS) // (2 * sum(headrooms)) for midpoint in midpoints),
        )
    )


def _ordering_key(key_overrides: dict[int, int]) -> Column:
    old, new = (
        lit(list(keys)).cast("array<long>")
        for keys in (key_overrides, key_overrides.values())
    )
    return when(
        col("key").isin(*key_overrides), map_from_arrays(old, new)[col("key")]
    ).otherwise(col("key"))


class _KeyRange(NamedTuple):
    """The key range ``[first, first + 2**bits)``. It is divisible if it contains more than one group."""

    first: int
    bits: int
    size: int
    divisible: bool


def _find_min_capacity(
    histogram: list[_KeyRange], offsets: list[int], num_shards: int
) -> tuple[int, list[int]]:
    """Return the minimum feasible shard capacity and its split points, expressed as cumulative sizes."""
    total = offsets[-1]

    def pack_greedily(capacity: int) -> list[int]:
        ends = [0]
        while len(ends) <= num_shards and ends[-1] < total:
            max_end = min(ends[-1] + capacity, total)
            range_index = bisect_right(offsets, max_end) - 1
            ends.append(
                max_end
                if max_end == total or histogram[range_index].divisible
                else offsets[range_index]
            )
        return ends

    min_capacity = bisect_left(
        range(total), True, key=lambda capacity: pack_greedily(capacity)[-1] == total
    )
    return min_capacity, pack_greedily(min_capacity)[1:-1]


def _split_key_ranges(groups: DataFrame, ranges: set[_KeyRange]) -> list[_KeyRange]:
    key = col("key")
    prefixes: dict[int, list[int]] = {}
    for key_range in ranges:
        prefixes.setdefault(key_range.bits, []).append(
            key_range.first >> key_range.bits
        )
    new_bits = [
        when(shiftright(key, bits).isin(values), bits - _BITS_PER_SPLIT)
        for bits, values in prefixes.items()
    ]
    matched = groups.withColumn("bits", coalesce(*new_bits)).dropna()
    subranges = matched.groupBy(expr("shiftleft(shiftright(key, bits), bits)"), "bits")
    return [
        _KeyRange(*row)
        for row in subranges.agg(F.sum("size"), count("*") > 1).collect()
    ]
