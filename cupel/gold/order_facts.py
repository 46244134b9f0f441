"""Order facts with a late-arriving customer dimension.

Orders that arrive before their customer reference the unknown member and are stored in a separate partition.
Repairing them once the customer arrives reads and rewrites only that partition, regardless of the fact table's size.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from cupel.cdc.apply import get_latest_changes
from cupel.gold.dimensions import (
    UNKNOWN_KEY,
    build_dimension,
    build_dimension_members,
    with_surrogate_key,
)
from cupel.operators.joins import lookup_join
from cupel.session import run_concurrently
from cupel.sources.tables import Table

BEFORE_CUSTOMER = "before_customer"
AFTER_CUSTOMER = "after_customer"


def _customer_attributes() -> dict[str, Column]:
    return {name: col(name) for name in ("segment", "country")}


def write_order_facts(
    orders_df: DataFrame,
    customers_df: DataFrame,
    fact_table: Table,
    customer_dimension: Table,
) -> None:
    """Write the customer dimension and the order facts that reference it, partitioning the facts by ``arrival``."""
    dimension_df = build_dimension(customers_df, "customer", _customer_attributes())
    arrival = when(col("customer_key") == UNKNOWN_KEY, BEFORE_CUSTOMER).otherwise(
        AFTER_CUSTOMER
    )
    run_concurrently(
        fact_table.spark,
        partial(customer_dimension.overwrite, dimension_df),
        partial(
            fact_table.overwrite,
            with_surrogate_key(orders_df, dimension_df, "customer").withColumn(
                "arrival", arrival
            ),
            clustered=True,
        ),
    )


def repair_unknown_customers(
    changes_df: DataFrame, fact_table: Table, customer_dimension: Table
) -> None:
    """Insert new, non-deleted customers from a CDC log into the dimension and rekey their early-arriving orders."""
    active_customers_df = get_latest_changes(changes_df).filter(~col("is_deleted"))
    new_customers_df = active_customers_df.join(
        customer_dimension.read(), "customer_id", "left_anti"
    )
    customer_dimension.append(
        build_dimension_members(new_customers_df, "customer", _customer_attributes())
    )

    def resolve_customer_keys(early_orders_df: DataFrame) -> DataFrame:
        return with_surrogate_key(
            early_orders_df.drop("customer_key"), customer_dimension.read(), "customer"
        )

    fact_table.rewrite([BEFORE_CUSTOMER], resolve_customer_keys, clustered=True)


def get_early_arriving_orders(
    fact_table: Table, customer_dimension: Table
) -> DataFrame:
    """Return orders that arrived before their customer, with a ``repaired`` flag and their dimension attributes."""
    joined_df = lookup_join(
        fact_table.read([BEFORE_CUSTOMER]),
        customer_dimension.read().drop("customer_id"),
        "customer_key",
    )
    is_repaired = (col("customer_key") != UNKNOWN_KEY).alias("repaired")
    return joined_df.select(
        "order_id", "customer_id", "total_amount", is_repaired, *_customer_attributes()
    )
