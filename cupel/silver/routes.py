"""Merge and deduplicate events across ingestion routes. The same event often arrives through several routes."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from cupel.bronze.flags import with_quality_flags
from cupel.functions.text import matching_condition_names
from cupel.schemas import EVENT_KEY
from cupel.silver.transactions import valid_transactions


def merge_ingestion_routes(dfs_by_route: Mapping[str, DataFrame]) -> DataFrame:
    """Return the latest valid record for each event, with its source ``routes`` and record count (``copies``).

    Each input must have the transaction fields, typed or as strings, plus ``arrived_at`` and a ``sequence`` number
    as a tiebreaker. Records with an unparseable amount are invalid on every route. Amount and customer ID each take
    their latest non-null value, so a missing amount or a missing or unparseable ID never overwrites a known value.
    """

    def get_valid_records(route: str) -> DataFrame:
        df = valid_transactions(
            with_quality_flags(dfs_by_route[route]), keep=["arrived_at", "sequence"]
        )
        return df.select(
            *EVENT_KEY,
            "arrived_at",
            lit(route).alias("route"),
            "sequence",
            "amount",
            "customer_id"
        )

    order_by = ("arrived_at", "route", "sequence")

    def last_non_null(name: str) -> Column:
        return F.max(when(col(name).isNotNull(), struct(*order_by, name)))[name].alias(
            name
        )

    events_df = (
        reduce(DataFrame.union, map(get_valid_records, dfs_by_route))
        .groupBy(*EVENT_KEY)
        .agg(
            last_non_null("amount"),
            last_non_null("customer_id"),
            F.max(struct(*order_by))["route"].alias("route"),
            F.min("arrived_at").alias("first_arrived_at"),
            count("*").alias("copies"),
            matching_condition_names(
                {name: bool_or(col("route") == name) for name in sorted(dfs_by_route)}
            ).alias("routes"),
        )
    )
    return events_df.select("event_id", *events_df.drop("event_id").columns)
