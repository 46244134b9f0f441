"""Data quality checks and reports that run on a directory of source tables."""

from collections.abc import Iterable
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cupel.functions.dates import utc_date
from cupel.operators.joins import orphans
from cupel.quality import anomalies, history, suites
from cupel.quality.checks import (
    WARNING,
    FreshnessCheck,
    NullRateCheck,
    ReferentialCheck,
    SchemaCheck,
    VolumeCheck,
)
from cupel.quality.results import RESULT_COLUMNS, save_results
from cupel.quality.runner import CheckSuite
from cupel.silver.queries import silver_rows
from cupel.sources.datasets import SNAPSHOT_TIME, read_table
from cupel.sources.lake import Lake

OUTCOME_COLUMNS = ("check_name", "passed", "severity", "metric_value", "threshold")

# The schema that downstream consumers expect of each source table.
EXPECTED_SCHEMAS = {
    "raw_transactions": "event_id string, timestamp bigint, amount double",
    "retail_orders": "order_id bigint, customer_id int, total_amount double",
    "customer_snapshot": "customer_id bigint, Email string, tier string",
    "customer_cdc": "op string, lsn bigint",
}

# For each child table, its foreign keys and the parent tables they reference.
FOREIGN_KEYS = {
    "retail_orders": {"customer_id": "customer_snapshot", "store_id": "stores"},
    "raw_transactions": {
        "customer_id": "customer_snapshot",
        "order_id": "retail_orders",
        "product_id": "products",
    },
}

# The ingestion or creation timestamp column of each source table.
TIME_COLUMNS = {
    "raw_transactions": "landed_at",
    "topic_messages": "timestamp",
    "retail_orders": "order_ts",
    "customer_snapshot": "created_at",
}

REQUIRED_FIELD_CHECKS = (
    NullRateCheck("event_id"),
    NullRateCheck("timestamp"),
    NullRateCheck("customer_id"),
    NullRateCheck("amount", 0.01, severity=WARNING),
)
DAILY_VOLUME_CHECK = VolumeCheck(20, 30_000)

# Expectations for the transaction exports, in the format of a check config file.
EXPORT_EXPECTATIONS = (
    {
        "check": "unique",
        "columns": ["event_id", "timestamp"],
        "max_rate": 0.05,
        "severity": WARNING,
    },
    {
        "check": "rule",
        "rule": "plausible_amount",
        "condition": "amount BETWEEN 0 AND 100000",
        "max_rate": 0.01,
    },
    {"check": "rule", "rule": "positive_quantity", "condition": "quantity > 0"},
    {
        "check": "rule",
        "rule": "not_from_the_future",
        "condition": "timestamp <= unix_millis(landed_at)",
        "max_rate": 0.01,
    },
    {
        "check": "rule",
        "rule": "known_channel",
        "condition": "lower(trim(channel)) IN ('till', 'web', 'app', 'kiosk', 'téléphone')",
        "max_rate": 0.01,
        "severity": WARNING,
    },
)


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _read_with_load_date(
    spark: SparkSession, data_dir: str, table: str = "raw_transactions"
) -> DataFrame:
    return read_table(spark, data_dir, table).withColumn(
        "load_date", utc_date(TIME_COLUMNS[table])
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose ``customer_id`` is null or missing from the customer snapshot."""
    orders = read_table(spark, data_dir, "retail_orders").select(
        "order_id", "customer_id", "order_ts", "total_amount"
    )
    return orphans(
        orders, "customer_id", read_table(spark, data_dir, "customer_snapshot")
    )


def dq_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source table's schema, listing missing columns and type mismatches."""

    def check_table(table: str, expected_ddl: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        check = SchemaCheck(StructType.fromDDL(expected_ddl))
        violations = {
            "missing": check.missing(df.schema),
            "mismatched": list(check.mismatched(df.schema)),
        }
        violation_cols = [
            lit(columns).cast("array<string>").alias(name)
            for name, columns in violations.items()
        ]
        return (
            CheckSuite(table, "bronze", [check])
            .run(df)
            .select("table", *OUTCOME_COLUMNS, *violation_cols)
        )

    return _union(
        check_table(table, expected_ddl)
        for table, expected_ddl in EXPECTED_SCHEMAS.items()
    )


def dq_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the null rate of the required columns in each daily load."""
    suite = CheckSuite("raw_transactions", "bronze", REQUIRED_FIELD_CHECKS)
    return suite.run_daily(_read_with_load_date(spark, data_dir), "load_date").select(
        "load_date", *OUTCOME_COLUMNS, "details"
    )


def dq_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each daily load's row count is within fixed bounds."""
    suite = CheckSuite("raw_transactions", "bronze", [DAILY_VOLUME_CHECK])
    return suite.run_daily(_read_with_load_date(spark, data_dir), "load_date").select(
        "load_date", *OUTCOME_COLUMNS, "details"
    )


def dq_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity, reporting the orphan rate of each foreign key."""
    load_table = cache(partial(read_table, spark, data_dir))
    results = [
        CheckSuite(
            child,
            "bronze",
            [ReferentialCheck(key, load_table(parent)) for key, parent in keys.items()],
        ).run(load_table(child))
        for child, keys in FOREIGN_KEYS.items()
    ]
    return _union(results).select("table", *OUTCOME_COLUMNS, "details")


def dq_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the freshness of each store's latest order. Stores with no orders fail."""
    suite = CheckSuite("retail_orders", "bronze", [FreshnessCheck("order_ts")])
    orders = read_table(spark, data_dir, "retail_orders")
    stores = read_table(spark, data_dir, "stores")
    return suite.run_by(orders, "store_id", stores, SNAPSHOT_TIME).select(
        "store_id", *OUTCOME_COLUMNS, "details"
    )


def dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard suite over three source tables as one job, and save the results."""

    def check_table(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return suites.standard_suite(
            table, "bronze", df.columns, TIME_COLUMNS[table]
        ).run(df, SNAPSHOT_TIME)

    results = _union(
        map(check_table, ("raw_transactions", "retail_orders", "customer_snapshot"))
    )
    return save_results(results, Lake.scratch(spark)["quality.results"]).select(
        "table", *OUTCOME_COLUMNS
    )


def dq_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness and value rules for each daily load."""
    load_table = partial(read_table, spark, data_dir)
    suite = suites.build_suite_from_config(
        "raw_transactions", "bronze", EXPORT_EXPECTATIONS, load_table
    )
    return suite.run_by(_read_with_load_date(spark, data_dir), "load_date").select(
        "load_date", *OUTCOME_COLUMNS, "details"
    )


def dq_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a null-rate run and a volume run over the daily loads, and return the history containing both."""
    history_table = Lake.scratch(spark)["quality.results"]
    loads = _read_with_load_date(spark, data_dir)
    for checks in (REQUIRED_FIELD_CHECKS, [DAILY_VOLUME_CHECK]):
        results = CheckSuite("raw_transactions", "bronze", checks).run_daily(
            loads, "load_date", SNAPSHOT_TIME
        )
        save_results(results, history_table, scope="load_date")
    return history_table.read().select("scope", *RESULT_COLUMNS)


def quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver transactions suite, save the results and evaluate the quality gate."""
    suite = suites.silver_transactions_suite(
        read_table(spark, data_dir, "customer_snapshot")
    )
    history_table = Lake.scratch(spark)["quality.results"]
    results, summary = suites.run_and_save(
        suite, silver_rows(spark, data_dir), history_table, SNAPSHOT_TIME
    )
    outcomes = results.select(
        "check_name",
        "table",
        "layer",
        "passed",
        "severity",
        "metric_value",
        "threshold",
    )
    return outcomes.withColumn("gate_closed", lit(summary.blocks_promotion))


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize saved results by table, layer and day."""
    return history.daily_summary(read_table(spark, data_dir, "check_history"))


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table's latest saved results block promotion."""
    return history.current_gate_status(read_table(spark, data_dir, "check_history"))


def dq_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's daily pass rate and critical failure count."""
    return history.daily_trend(read_table(spark, data_dir, "check_history"))


def dq_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one alert record per incident (consecutive failures of a check)."""
    incidents = history.find_incidents(read_table(spark, data_dir, "check_history"))
    return Lake.scratch(spark).publish("quality.alerts", incidents)


def dq_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when the mean or standard deviation of Silver amounts drifts from the trailing two-week baseline."""
    return anomalies.detect_amount_drift(silver_rows(spark, data_dir))


def dq_volume_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in the daily row counts of transaction exports, topic messages and orders."""
    source_dfs = [
        _read_with_load_date(spark, data_dir, table).select(
            lit(table).alias("source"), "load_date"
        )
        for table in ("raw_transactions", "topic_messages", "retail_orders")
    ]
    return anomalies.detect_volume_spikes(_union(source_dfs))
