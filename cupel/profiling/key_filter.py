"""A blocked Bloom filter stored as a table, for detecting orphans without rescanning the parent table.

Each key hashes to one block, stored as a row, and sets one bit in each of its eight words (Putze, Sanders and
Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). The filter is built with an aggregation and
probed with a join, so it never has to fit on one machine. It uses two bytes per key, has no false negatives,
and has a false positive rate of about 0.1%.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from cupel.operators.joins import lookup_join

_WORD_INDICES = range(8)
_KEYS_PER_BLOCK = 32


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), key), lit(num_blocks))


def _bit_mask(key: str, word_index: int) -> Column:
    position = (
        shiftrightunsigned(xxhash64(lit("bits"), key), 6 * word_index)
        .bitwiseAND(63)
        .cast("int")
    )
    return call_function("shiftleft", lit(1).cast("long"), position)


def build_bloom_filter(parent_df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter from a key column. Probe it only with columns of the same type."""
    num_blocks = max(1, math.ceil(parent_df.count() / _KEYS_PER_BLOCK))
    words = [bit_or(_bit_mask(key, i)).alias(f"word_{i}") for i in _WORD_INDICES]
    return parent_df.groupBy(_block_index(key, num_blocks).alias("block")).agg(
        lit(num_blocks).alias("blocks"), *words
    )


def find_definite_orphans(
    child_df: DataFrame, key: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the child rows whose non-null key is definitely not in the Bloom filter."""
    first_block = bloom_filter.select("blocks").first()
    non_null_df = child_df.filter(col(key).isNotNull())
    if first_block is None:
        return non_null_df
    joined_df = lookup_join(
        non_null_df.withColumn("block", _block_index(key, first_block["blocks"])),
        bloom_filter.drop("blocks"),
        "block",
    )
    might_contain = reduce(
        and_,
        [col(f"word_{i}").bitwiseAND(_bit_mask(key, i)) != 0 for i in _WORD_INDICES],
    )
    return joined_df.filter(~might_contain.eqNullSafe(True)).select(*child_df.columns)
