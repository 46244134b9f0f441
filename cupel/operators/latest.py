"""Deduplication to the latest version of each key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


class Versioning(NamedTuple):
    """Rows with the same ``keys`` are versions of one record; the greatest by ``order_by`` is the current version."""

    keys: Sequence[str]
    order_by: Sequence[str]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values.

    Spark applies the window group limit in each task before the shuffle, so a heavily duplicated key sends only one
    row per task to its reducer. List the highest-cardinality key column first, as the sort compares it cheaply.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*[desc(name) for name in order_by])
    return (
        df.withColumn("_age", row_number().over(newest_first))
        .filter(col("_age") == 1)
        .drop("_age")
    )
