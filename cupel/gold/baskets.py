"""Market basket analysis: products that are frequently bought together.

Enumerating every pair in a basket is quadratic in the basket's size, and one skewed order id may account for a
third of all rows. Three optimizations limit that cost while keeping the results exact:

1. A product below the minimum support cannot be in a frequent pair, so it is pruned first.
2. The largest basket is never exploded. A pair in two or more baskets is found through another one, and its count
   is incremented if the largest basket contains both products.
3. Other large baskets are hashed into tiles, so no task holds more than two tiles of a basket at once, and pair
   counts are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cupel.operators.joins import lookup_join
from cupel.sources.scratch import materialize

TILE_PRODUCTS = 256


def basket_pairs(
    transactions_df: DataFrame, min_baskets: int = 2, tile_products: int = TILE_PRODUCTS
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders, with their support and lift."""
    if min_baskets < 2:
        raise ValueError(
            "A pair must share at least two baskets to count as bought together"
        )
    items_df = materialize(
        transactions_df.select("order_id", "product_id").dropna().distinct()
    )

    # One row for each basket that needs several tiles, and one with a null id for all the others.
    basket_sizes_df = materialize(
        items_df.groupBy(col("order_id").alias("basket"))
        .agg(count("*").alias("size"))
        .groupBy(when(col("size") > tile_products, col("basket")).alias("order_id"))
        .agg(
            count("*").alias("baskets"),
            F.max("size").alias("size"),
            max_by("basket", "size").alias("largest"),
        )
    )
    basket_count, largest_basket_id = basket_sizes_df.agg(
        F.sum("baskets"), max_by("largest", "size")
    ).first()
    in_largest_basket = col("order_id") == lit(largest_basket_id)

    frequent_products_df = materialize(
        items_df.groupBy("product_id")
        .agg(
            count("*").alias("baskets"), bool_or(in_largest_basket).alias("in_largest")
        )
        .filter(col("baskets") >= min_baskets)
    )
    candidates_df = lookup_join(
        items_df.filter(~in_largest_basket),
        frequent_products_df,
        "product_id",
        "left_semi",
    )
    tile_counts_df = basket_sizes_df.select(
        "order_id", ceil(col("size") / tile_products).alias("tiles")
    )
    pairs_df = _count_pairs(
        lookup_join(candidates_df, tile_counts_df, "order_id").fillna(1, "tiles")
    )

    for side in "ab":
        pairs_df = lookup_join(
            pairs_df,
            frequent_products_df.toDF(
                f"product_{side}", f"baskets_{side}", f"largest_{side}"
            ),
            f"product_{side}",
        )
    pair_count = col("count") + (col("largest_a") & col("largest_b")).cast("int")
    total_baskets = lit(basket_count).cast("double")
    return pairs_df.filter(pair_count >= min_baskets).select(
        "product_a",
        "product_b",
        pair_count.alias("baskets"),
        "baskets_a",
        "baskets_b",
        (pair_count / total_baskets).alias("support"),
        (
            pair_count
            * total_baskets
            / (col("baskets_a").cast("double") * col("baskets_b"))
        ).alias("lift"),
    )


def _count_pairs(items_df: DataFrame) -> DataFrame:
    """Count the baskets containing each product pair, processing each pair of tiles in a basket once."""
    tiled_df = items_df.select(
        "order_id",
        "product_id",
        pmod(xxhash64("product_id"), col("tiles")).alias("tile"),
        explode(sequence(lit(0), col("tiles") - 1)).alias("other"),
    ).withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
    tile_pairs_df = tiled_df.groupBy("order_id", "low", "high").agg(
        *[
            collect_list(when(col("tile") == col(side), col("product_id"))).alias(
                f"{side}_products"
            )
            for side in ("low", "high")
        ]
    )
    return (
        tile_pairs_df.withColumn("one", explode("low_products"))
        .withColumn("another", explode("high_products"))
        .filter((col("low") != col("high")) | (col("one") < col("another")))
        .groupBy(
            least("one", "another").alias("product_a"),
            greatest("one", "another").alias("product_b"),
        )
        .count()
    )
