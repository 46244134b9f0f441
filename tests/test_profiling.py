"""Check that approximate results match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from cupel.functions.sql import label, utc_date
from cupel.gold.sql import GRAINS, REGION
from cupel.profiling import queries
from cupel.profiling.columns import profile_columns, find_hot_keys
from cupel.profiling.key_filter import build_bloom_filter, find_definite_orphans
from cupel.quality.sql import is_orphan
from cupel.sources.scratch import materialize
from tests.support import query_duckdb, frame, rows


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_column_profile(spark, data_dir):
    profile = {
        name: metrics
        for name, *metrics in rows(queries.approx_column_profile(spark, data_dir))
    }
    table = query_duckdb(data_dir, "FROM raw_transactions")
    assert sorted(profile) == sorted(table.column_names)
    for name, (*exact_metrics, approx_distinct) in profile.items():
        values = table[name].to_pylist()
        strings = [value for value in values if isinstance(value, str)]
        blank_count = sum(not text.strip(" ") for text in strings)
        max_length = max(map(len, strings), default=None)
        assert exact_metrics == [
            len(values),
            values.count(None),
            blank_count,
            max_length,
        ]
        assert is_close_count(
            approx_distinct, len({repr(value) for value in values if value is not None})
        )


def test_empty_and_all_null_tables_have_a_profile_and_no_hot_keys(spark):
    for count in (0, 2):
        df = frame(spark, "a long, b string", [(None, None)] * count)
        assert rows(profile_columns(df)) == [
            (name, count, count, 0, None, 0) for name in "ab"
        ]
        assert rows(find_hot_keys(df, ["a"])) == []


def assert_hot_keys(estimated_counts, values):
    counts = Counter(value for value in values if value is not None)
    total = len(values)
    assert {value for value, count in counts.items() if count >= 0.01 * total} <= set(
        estimated_counts
    )
    for value, estimate in estimated_counts.items():
        assert counts[value] >= 0.005 * total
        assert abs(estimate - counts[value]) <= 0.002 * total


def test_hot_keys_in_raw_transactions(spark, data_dir):
    hot_keys = rows(queries.approx_hot_keys(spark, data_dir))
    table = query_duckdb(data_dir, "FROM raw_transactions")
    for column in queries.KEY_COLUMNS:
        assert_hot_keys(
            {value: count for name, value, count in hot_keys if name == column},
            table[column].to_pylist(),
        )


def test_hot_keys_when_cardinality_far_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    key = (
        when(bucket < 333, -1)
        .when(bucket < 343, -2)
        .when(bucket < 347, -3)
        .otherwise(col("id"))
    )
    df = spark.range(200_000, numPartitions=12).select(key.alias("key"))
    assert_hot_keys(
        dict(rows(find_hot_keys(df, ["key"]), "key_value", "approx_rows")),
        [key for (key,) in rows(df)],
    )


def test_amount_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT {utc_date("landed_at")}, coalesce({label("channel")}, 'UNKNOWN'), list(amount ORDER BY amount)
        FROM raw_transactions WHERE isfinite(amount) GROUP BY ALL
    """
    groups = zip(
        rows(queries.approx_amount_quantiles(spark, data_dir)),
        rows(query_duckdb(data_dir, exact_sql)),
        strict=True,
    )
    for (*summary, p50, p95, p99), (day, channel, amounts) in groups:
        assert summary == [day, channel, len(amounts), amounts[0], amounts[-1]]
        assert p50 <= p95 <= p99
        for quantile, estimate in ((0.5, p50), (0.95, p95), (0.99, p99)):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.002 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_distinct_customers_from_daily_sketches(spark, data_dir):
    exact_sql = f"""
        SELECT grain, CAST(date_trunc(grain, {utc_date("order_ts")}) AS DATE), {REGION}, count(*),
               count(DISTINCT customer_id)
        FROM retail_orders LEFT JOIN stores USING (store_id), {GRAINS}
        WHERE order_ts IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
    """
    estimates = rows(queries.approx_distinct_customers(spark, data_dir))
    for approx_row, exact_row in zip(
        estimates, rows(query_duckdb(data_dir, exact_sql)), strict=True
    ):
        assert approx_row[:-1] == exact_row[:-1]
        assert is_close_count(approx_row[-1], exact_row[-1])


def test_orphan_screen_has_no_false_positives_and_few_false_negatives(spark, data_dir):
    exact_sql = f"""
        SELECT order_id, count(*), min(landed_at) FROM raw_transactions
        WHERE order_id IS NOT NULL AND {is_orphan("order_id", "retail_orders")} GROUP BY order_id
    """
    reported = rows(queries.approx_orphan_screen(spark, data_dir))
    expected = rows(query_duckdb(data_dir, exact_sql))
    assert set(reported) <= set(expected)
    assert len(expected) - len(reported) <= max(3, 0.02 * len(expected))


@pytest.mark.usefixtures("no_broadcasts")
def test_bloom_filter_maintains_error_rate_without_broadcast(spark):
    bloom_filter = materialize(build_bloom_filter(spark.range(0, 200_000, 2), "id"))
    orphan_counts = dict(
        rows(
            find_definite_orphans(spark.range(200_000), "id", bloom_filter)
            .groupBy(col("id") % 2)
            .count()
        )
    )
    assert list(orphan_counts) == [1]
    assert orphan_counts[1] > 99_700
