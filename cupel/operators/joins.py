"""Many-to-one joins that handle large dimensions and skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cupel.functions.conversion import column_as, comparable_type
from cupel.session import fits_broadcast, shuffle_partitions

# Broadcast threshold for narrow DataFrames with a known row count. Large enough for a streaming micro-batch.
MAX_BROADCAST_ROWS = 200_000

# A key is salted across multiple tasks once it has roughly this many rows.
HOT_KEY_ROWS = 50_000
SAMPLE_FRACTION = 0.002

# Any key outside the top 1,000 accounts for less than 0.1% of the rows and is joined without salting.
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 2_048


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    dimension_rows: int | None = None,
) -> DataFrame:
    """Join facts to a dimension with few rows per key. ``how`` is left, inner, left_semi or left_anti.

    The dimension is broadcast if it is small enough, based on the ``dimension_rows`` count when provided.
    Otherwise this is a salted shuffle join: facts with null or hot keys are spread across tasks, and the
    dimension rows for hot keys are replicated for every salt.
    """
    if (
        fits_broadcast(dimension)
        if dimension_rows is None
        else dimension_rows <= MAX_BROADCAST_ROWS
    ):
        return facts.join(broadcast(dimension), key, how)

    num_salts = min(shuffle_partitions(facts.sparkSession), _MAX_SALTS)
    is_hot = has_hot_key(facts, key)
    # Salt by partition ID rather than randomly, so a retried task sends each row to the same shuffle partition.
    salt = when(is_hot | col(key).isNull(), spark_partition_id() % num_salts).otherwise(
        0
    )
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salt_col = unique_column_name("_salt", facts, dimension)
    return (
        facts.withColumn(salt_col, salt)
        .join(dimension.withColumn(salt_col, exploded_salts), [key, salt_col], how)
        .drop(salt_col)
    )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name, appending underscores until it collides with no column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def orphans(
    children: DataFrame,
    child_key: str,
    parents: DataFrame,
    parent_key: str | None = None,
) -> DataFrame:
    """Return child rows whose key is null or has no matching parent.

    String keys are cast to the other side's type and treated as null if the cast fails.
    """
    sides = [(children.schema, child_key), (parents.schema, parent_key or child_key)]
    common_type = comparable_type(*(schema[name].dataType for schema, name in sides))
    key = unique_column_name("_key", children)
    child_expr, parent_expr = (
        column_as(schema, name, common_type or schema[name].dataType).alias(key)
        for schema, name in sides
    )
    return lookup_join(
        children.select("*", child_expr), parents.select(parent_expr), key, "left_anti"
    ).drop(key)


def has_hot_key(df: DataFrame, key: str) -> Column:
    """Return whether a row's key is too frequent for one task.

    This is estimated from a sample, so use it only to distribute work, never to determine results.
    """
    return xxhash64(col(key).cast("string")).isin(_hot_key_hashes(df, key))


def _hot_key_hashes(facts: DataFrame, key: str) -> list[int]:
    sample = facts.select(key).sample(SAMPLE_FRACTION, seed=0)
    counts = sample.groupBy(xxhash64(col(key).cast("string")).alias("hash")).count()
    hot_keys = counts.filter(col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
    return [
        row["hash"]
        for row in hot_keys.orderBy(desc("count")).limit(_MAX_HOT_KEYS).collect()
    ]
