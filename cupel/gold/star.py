"""The star schema: a transaction fact table with date, customer, store and product dimensions."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth, month, to_date, weekday, year

from cupel.functions.dates import period_start
from cupel.functions.text import empty_to_null, label, coalesce_unknown
from cupel.gold.dimensions import build_dimension, with_surrogate_key
from cupel.operators.joins import lookup_join
from cupel.session import run_concurrently
from cupel.sources.lake import Lake
from cupel.sources.scratch import materialize
from cupel.sources.tables import Table

DIMENSIONS = ("date", "customer", "store", "product")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def build_star_schema(
    transactions: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    lake: Lake,
    since: date | None = None,
) -> None:
    """Write ``gold.fact_transactions`` and its four dimensions. Every fact key matches exactly one dimension row.

    With ``since``, the facts of earlier dates stay as they are, and so do the members that have left their source.
    The transactions are sampled for hot keys before a large dimension is joined, so they should be stored.
    """
    fact_table, dimensions = lake["gold.fact_transactions"], _build_source_dimensions(
        customers, stores, products
    )
    partitions_to_replace = fact_table.partitions()
    if since:
        transactions = transactions.filter(col("event_date") >= since)
        partitions_to_replace = [
            key for key in partitions_to_replace if key >= f"{since:%Y%m%d}"
        ]
        dimensions = {
            name: _retain_existing_members(dim, lake[f"gold.dim_{name}"], name)
            for name, dim in dimensions.items()
        }

    facts = transactions.withColumn("date_key", date_key("event_date"))
    for name, dim in dimensions.items():
        facts = with_surrogate_key(facts, dim, name)
    facts = facts.select(
        "record_id",
        "order_id",
        "event_time",
        "quantity",
        "amount",
        *[f"{name}_key" for name in DIMENSIONS],
    )

    run_concurrently(
        lake.spark,
        partial(fact_table.replace_partitions, facts, partitions_to_replace),
        *[
            partial(lake[f"gold.dim_{name}"].overwrite, dim)
            for name, dim in dimensions.items()
        ],
    )
    lake["gold.dim_date"].overwrite(_build_date_dimension(fact_table.read()))


def read_star_schema(lake: Lake) -> DataFrame:
    """Read the fact table joined to all of its dimensions."""
    facts = lake["gold.fact_transactions"].read()
    for name in DIMENSIONS:
        facts = lookup_join(
            facts, lake[f"gold.dim_{name}"].read(), f"{name}_key", "inner"
        )
    return facts


def _build_source_dimensions(
    customers: DataFrame, stores: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    def clean_text_cols(*names: str) -> dict[str, Column]:
        return {name: coalesce_unknown(empty_to_null(name)) for name in names}

    numeric_cols = {name: col(name) for name in ("category_id", "list_price")}
    return {
        "customer": build_dimension(
            customers,
            "customer",
            {
                "segment": coalesce_unknown(label("segment")),
                **clean_text_cols("country"),
            },
        ),
        "store": build_dimension(
            stores,
            "store",
            clean_text_cols("store_name", "sales_region", "store_format"),
        ),
        "product": build_dimension(
            products, "product", clean_text_cols("product_name") | numeric_cols
        ),
    }


def _retain_existing_members(
    members: DataFrame, dim_table: Table, name: str
) -> DataFrame:
    if not dim_table.exists():
        return members
    return materialize(
        members.unionByName(dim_table.read().join(members, f"{name}_key", "left_anti"))
    )


def _build_date_dimension(facts: DataFrame) -> DataFrame:
    event_date = to_date(col("date_key").cast("string"), "yyyyMMdd")
    return (
        facts.select("date_key")
        .distinct()
        .withColumns(
            {
                "event_date": event_date,
                "week_start": period_start(event_date, "week"),
                "month_start": period_start(event_date, "month"),
                "year": year(event_date),
                "iso_weekday": weekday(event_date) + 1,
            }
        )
    )
