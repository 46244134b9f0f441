"""Cross-layer pipeline entry points that run on a directory of source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from cupel.bronze.batch import load_by_arrival
from cupel.bronze.lines import json_lines_to_bronze
from cupel.bronze.queries import bronze_rows, raw_exports
from cupel.functions.dates import utc_date
from cupel.functions.money import money_sum, coalesce_zero
from cupel.gold.sales import store_daily, rollup_aggregates, total_aggregates
from cupel.plans import adhoc, corrections, promotion
from cupel.plans.refresh import RefreshRun
from cupel.quality.suites import build_suite_from_config
from cupel.session import run_concurrently
from cupel.silver.queries import silver_rows
from cupel.sources.datasets import SNAPSHOT_TIME, read_table, read_tables
from cupel.sources.lake import Lake
from cupel.sources.scratch import materialize

LANDED_FILE_CHECKS = [
    {
        "check": "compliance",
        "expected": "timestamp long, customer_id long, amount double",
        "max_rate": 0.001,
    },
    {"check": "null_rate", "column": "event_id", "max_rate": 0.0001},
    {"check": "null_rate", "column": "timestamp", "max_rate": 0.0001},
    {
        "check": "referential",
        "child_key": "customer_id",
        "parents": "customer_snapshot",
        "max_rate": 0.0005,
    },
    {"check": "volume", "min_rows": 20, "max_rows": 30_000, "severity": "warning"},
]

DRIFT_CHECKS = [
    {"check": "mean_drift", "column": "amount", "severity": "critical"},
    {"check": "stddev_drift", "column": "amount", "severity": "warning"},
    {"check": "volume_spike", "severity": "warning"},
]


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through Silver, then resume it to completion. Return the Gold rows for the promoted dates."""
    lake = Lake.scratch(spark)
    customers = read_table(spark, data_dir, "customer_snapshot")
    refresh = RefreshRun(
        lake,
        raw_exports(spark, data_dir),
        customers,
        f"refresh-{SNAPSHOT_TIME:%Y-%m-%d}",
        SNAPSHOT_TIME,
    )
    refresh.run(through="silver")
    refresh.run()
    return lake["gold.segment_daily"].read()


def gated_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote order dates that pass their quality checks. Return each date's promotion status and Gold totals."""
    orders, customers = read_tables(
        spark, data_dir, "retail_orders", "customer_snapshot"
    )
    lake = Lake.scratch(spark)
    gold = lake["gold.store_orders"]
    promotion_status = promotion.promote_orders(
        orders, customers, gold, lake["quality.results"]
    )
    silver_counts = (
        promotion.with_order_date(orders)
        .groupBy("order_date")
        .agg(count("*").alias("silver_rows"))
    )
    gold_totals = (
        gold.read()
        .groupBy("order_date")
        .agg(
            F.sum("orders").alias("gold_orders"),
            money_sum("revenue").alias("gold_revenue"),
        )
    )
    return silver_counts.join(promotion_status, "order_date").join(
        gold_totals, "order_date", "left"
    )


def _gate(
    lake: Lake, data_dir: str, layer: str, checks: list[dict]
) -> promotion.QualityGate:
    suite = build_suite_from_config(
        "transactions", layer, checks, partial(read_table, lake.spark, data_dir)
    )
    return promotion.QualityGate(
        suite, lake["quality.results"], lake["quality.alerts"], as_of=SNAPSHOT_TIME
    )


def silver_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote only the daily JSON loads that pass their checks to Silver. Return each load date's promotion status."""
    lake = Lake.scratch(spark)
    bronze = lake["bronze.transactions"]
    silver = lake["silver.transactions"]
    bronze.replace_partitions(
        json_lines_to_bronze(read_table(spark, data_dir, "landing_lines"))
    )
    gate = _gate(lake, data_dir, "bronze", LANDED_FILE_CHECKS)
    results = gate.check(bronze.read(), "ingestion_date")
    passing_dates = promotion.get_promotable_dates(results)
    order_by = ("landed_at", "file_path", "line_no")
    promotion.promote_load_to_silver(
        bronze.read(passing_dates),
        silver,
        lake["quarantine.transactions"],
        passing_dates,
        gate.suite,
        order_by,
    )

    bronze_counts = (
        bronze.read()
        .groupBy(col("ingestion_date").alias("load_date"))
        .agg(count("*").alias("bronze_rows"))
    )
    silver_totals = (
        silver.read()
        .groupBy(utc_date("landed_at").alias("load_date"))
        .agg(*total_aggregates())
    )
    promotion_status = promotion.daily_promotion_status(results, "load_date")
    load_summary = bronze_counts.join(promotion_status, "load_date").join(
        silver_totals, "load_date", "left"
    )
    silver_metrics = zeroifnull("transactions").alias("silver_rows"), coalesce_zero(
        "revenue"
    ).alias("silver_amount")
    return load_summary.select(
        "load_date", "bronze_rows", "failed_checks", "promoted", *silver_metrics
    )


def gold_anomaly_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block dates with amount drift from Gold and record alerts. Return each check result with its Gold totals."""
    lake = Lake.scratch(spark)
    gold = lake["gold.store_daily"]
    gate = _gate(lake, data_dir, "silver", DRIFT_CHECKS)
    silver = materialize(
        silver_rows(spark, data_dir).select("event_date", "store_id", "amount")
    )
    results = promotion.promote(silver, gate, store_daily, gold)

    gold_totals = gold.read().groupBy("event_date").agg(*rollup_aggregates())
    return (
        results.withColumn("event_date", col("scope").cast("date"))
        .select("event_date", "check_name", "severity", "metric_value", "passed")
        .join(
            promotion.daily_promotion_status(results, "event_date").select(
                "event_date", "promoted"
            ),
            "event_date",
        )
        .join(
            gold_totals.toDF("event_date", "gold_transactions", "gold_revenue"),
            "event_date",
            "left",
        )
    )


def bronze_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Bronze and Silver, then replay Bronze with corrected timestamp units. Return the changes to Silver."""
    lake = Lake.scratch(spark)
    bronze = lake["bronze.transactions"]
    silver = lake["silver.transactions"]
    run_concurrently(
        spark,
        partial(load_by_arrival, raw_exports(spark, data_dir), bronze),
        partial(silver.overwrite, silver_rows(spark, data_dir)),
    )
    return corrections.replay_bronze(bronze, silver, corrections.fix_time_units)


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = adhoc.STORE_OVERVIEW
) -> DataFrame:
    """Run SQL against Bronze, Silver and Gold views. The default query summarizes each store across the layers."""
    lake = Lake.scratch(spark)
    silver = lake.publish("silver.transactions", silver_rows(spark, data_dir))
    tables = {
        "bronze.transactions": bronze_rows(spark, data_dir),
        "silver.transactions": silver,
        "gold.store_daily": lake.publish("gold.store_daily", store_daily(silver)),
        "stores": read_table(spark, data_dir, "stores"),
    }
    return adhoc.run_sql(spark, statement, tables)
