import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, explode, floor, lit

from cupel.gold import order_facts, star
from cupel.gold.baskets import basket_pairs
from cupel.silver.queries import silver_rows
from cupel.sources.datasets import read_tables
from tests.support import list_data_files, frame, rows


@pytest.mark.parametrize("min_baskets", [2, 3])
def test_tiled_basket_pair_counts_are_exact(spark, min_baskets):
    rng = random.Random(0)
    baskets = [rng.sample(range(60), size) for size in (55, 40, 23, *[1, 2, 3, 4] * 10)]
    order_lines = [
        (order_id, product_id)
        for order_id, products in enumerate(baskets)
        for product_id in products * 2
    ]
    pairs_df = basket_pairs(
        frame(spark, "order_id long, product_id long", order_lines),
        min_baskets,
        tile_products=5,
    )
    pair_counts = Counter(
        pair for products in baskets for pair in combinations(sorted(products), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )
    assert rows(pairs_df, "product_a", "product_b", "baskets") == expected


def test_large_basket_avoids_pair_explosion(spark):
    # Expanding a basket of 200,000 products would generate twenty billion pairs.
    products_df = spark.range(200_000).withColumnRenamed("id", "product_id")
    order_lines_df = products_df.withColumn(
        "order_id", explode(array(lit(-1), floor(col("product_id") / 2)))
    )
    assert rows(basket_pairs(order_lines_df).groupBy("baskets").count()) == [
        (2, 100_000)
    ]


def test_fact_keys_match_one_dimension_row_and_are_stable_across_rebuilds(
    spark, lake, odd_dir
):
    customers_df, stores_df, products_df = read_tables(
        spark, odd_dir, "customer_snapshot", "stores", "products"
    )
    star.build_star_schema(
        silver_rows(spark, odd_dir),
        customers_df.filter("customer_id > 2"),
        stores_df,
        products_df,
        lake,
    )
    initial_keys = set(
        rows(lake["gold.dim_customer"].read(), "customer_id", "customer_key")
    )

    star.build_star_schema(
        silver_rows(spark, odd_dir), customers_df, stores_df, products_df, lake
    )
    assert initial_keys < set(
        rows(lake["gold.dim_customer"].read(), "customer_id", "customer_key")
    )
    for name in star.DIMENSIONS:
        key_counts = Counter(rows(lake[f"gold.dim_{name}"].read(), f"{name}_key"))
        assert {
            key_counts[key]
            for key in rows(lake["gold.fact_transactions"].read(), f"{name}_key")
        } == {1}


def test_incremental_rebuild_preserves_older_facts_and_referenced_dimension_rows(
    spark, lake, odd_dir
):
    customers_df, stores_df, products_df = read_tables(
        spark, odd_dir, "customer_snapshot", "stores", "products"
    )
    silver_df = silver_rows(spark, odd_dir)
    fact_table = lake["gold.fact_transactions"]
    since = date(2024, 1, 16)
    star.build_star_schema(silver_df, customers_df, stores_df, products_df, lake)
    initial_files = list_data_files(fact_table)
    is_retained = col("event_date") != since
    expected = rows(star.read_star_schema(lake).filter(is_retained))

    star.build_star_schema(
        silver_df.filter(is_retained),
        customers_df.limit(0),
        stores_df,
        products_df,
        lake,
        since,
    )
    assert rows(star.read_star_schema(lake)) == expected
    assert (
        initial_files & list_data_files(fact_table)
        == {name for name in initial_files if name < "date_key=20240116"}
        != set()
    )


def test_unknown_customer_repair_is_idempotent_and_preserves_totals_and_matched_orders(
    spark, lake, odd_dir
):
    orders_df, snapshot_df, changes_df = read_tables(
        spark, odd_dir, "retail_orders", "customer_snapshot", "customer_cdc"
    )
    fact_table = lake["gold.fact_orders"]
    customer_table = lake["gold.dim_order_customer"]
    order_facts.write_order_facts(orders_df, snapshot_df, fact_table, customer_table)
    matched_files = {
        name
        for name in list_data_files(fact_table)
        if order_facts.AFTER_CUSTOMER in name
    }

    states = []
    for _ in range(2):
        order_facts.repair_unknown_customers(changes_df, fact_table, customer_table)
        states.append((rows(fact_table.read()), rows(customer_table.read())))
    assert states[0] == states[1]
    assert customer_table.read().count() > snapshot_df.count() + 1
    assert rows(fact_table.read(), "order_id", "total_amount") == rows(
        orders_df, "order_id", "total_amount"
    )
    assert matched_files < list_data_files(fact_table)
