"""Z-order clustering, so that a filter on any clustering column can skip most of a table's files."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from cupel.operators.ranges import Ranges
from cupel.session import estimated_bytes
from cupel.sources.tables import Table
from cupel.upkeep.compaction import TARGET_FILE_BYTES

# With fewer files, too many of them span discontinuities in the Z-order curve for data skipping to be effective.
MIN_FILES = 32
_CELLS_PER_FILE = 8
_MAX_BITS = 12


def write_zordered(
    df: DataFrame, target: Table, columns: Sequence[str], files: int | None = None
) -> DataFrame:
    """Write stored rows to an unpartitioned table, Z-ordered by ``columns``, and return its ``get_file_ranges`` stats.

    Z-values are computed from ranks rather than raw values, so any data type works, and sparse IDs, outliers and
    frequent values don't skew the layout. ``files`` defaults to a count that yields files of about 128 MB.
    """
    files = files or max(MIN_FILES, math.ceil(estimated_bytes(df) / TARGET_FILE_BYTES))
    bits = min(math.ceil(math.log2(files * _CELLS_PER_FILE) / len(columns)), _MAX_BITS)
    indexed = _with_z_value(df, columns, bits).withColumn(
        "_row", monotonically_increasing_id()
    )
    # The _row tiebreaker lets rows with identical clustering values be split across files.
    ordered = indexed.repartitionByRange(
        files, "_z", *columns, "_row"
    ).sortWithinPartitions("_z", *columns)
    target.overwrite(ordered.drop("_z", "_row"), clustered=True)
    return get_file_ranges(target, columns)


def with_file_number(table: Table) -> DataFrame:
    """Read a clustered table and add ``file_no``, the position of each row's file along the Z-order curve."""
    file_number = regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).cast("int")
    return table.read().withColumn("file_no", file_number)


def get_file_ranges(table: Table, columns: Sequence[str]) -> DataFrame:
    """Return each file's row count and the per-column min/max statistics used for data skipping."""
    bounds = [
        agg_func(name).alias(f"{agg_func.__name__}_{name}")
        for name in columns
        for agg_func in (F.min, F.max)
    ]
    return (
        with_file_number(table)
        .groupBy("file_no")
        .agg(count("*").alias("row_count"), *bounds)
    )


def _with_z_value(df: DataFrame, columns: Sequence[str], bits: int) -> DataFrame:
    """Add ``_z``, the Z-value formed by interleaving the bits of each column's quantile rank."""
    row_count, num_buckets = df.count(), 1 << bits
    result = df.withColumn("_z", lit(0).cast("long"))
    for axis, name in enumerate(columns):
        # Break ties on the other columns, so a frequent value spans quantiles in proportion to its row count.
        quantiles = Ranges.of(
            df,
            struct(name, *[other for other in columns if other != name]),
            num_buckets,
            row_count,
        )
        ranks = [
            index * num_buckets // (len(quantiles.cuts) + 1)
            for index in range(len(quantiles.cuts) + 1)
        ]
        z_lookup = [
            sum((rank >> bit & 1) << (bit * len(columns) + axis) for bit in range(bits))
            for rank in ranks
        ]
        axis_bits = get(from_json(lit(str(z_lookup)), "array<bigint>"), "_quantile")
        result = (
            quantiles.numbered(result, "_quantile")
            .withColumn("_z", col("_z") + axis_bits)
            .drop("_quantile")
        )
    return result
