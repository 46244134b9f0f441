"""CLI command handlers. Each handler's docstring is used as its help text."""

import json
from argparse import Namespace
from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.bronze import batch, responses
from cupel.catalog import discover_queries
from cupel.cdc import apply, erasure
from cupel.gold import star
from cupel.monitoring import gauges, sla
from cupel.monitoring.run_log import read_run_log
from cupel.plans import adhoc, corrections
from cupel.plans.refresh import STAGES, RefreshRun
from cupel.quality import suites
from cupel.quality.runner import CheckSuite
from cupel.schemas import EXTENDED_TRANSACTION, TRANSACTION
from cupel.silver.customers import normalize_customers
from cupel.sources.files import SOURCE_FILE, read_source
from cupel.sources.lake import PARTITIONING, TABLE_FORMATS, Lake
from cupel.sources.location import Location
from cupel.sources.tables import Table
from cupel.sources.topics import TopicSource
from cupel.streaming import ingestion, monitors
from cupel.streaming.jobs import STREAMING_JOBS
from cupel.streaming.runs import StreamRunConfig
from cupel.upkeep import clustering, compaction, retention

# The exit status of `check` when a critical check fails. 1 is a crash and 2 a usage error.
EXIT_BLOCKED = 3


def ingest_batch(spark: SparkSession, args: Namespace) -> None:
    """Load the files under a path into one date partition of a Bronze table."""
    report = batch.ingest_batch(
        args.source,
        _get_bronze_table(spark, args),
        args.partition_date,
        _parse_schema(args),
        args.format,
    )
    _print_report(asdict(report))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a Bronze table over a date range."""
    batch.backfill(
        args.source,
        _get_bronze_table(spark, args),
        args.first,
        args.last,
        args.arrival_column,
        args.format,
    )


def backfill_folders(spark: SparkSession, args: Namespace) -> None:
    """Backfill a Bronze table over a date range, reading only the matching dt=YYYY-MM-DD directories."""
    batch.backfill_folders(
        args.sources, _get_bronze_table(spark, args), args.first, args.last
    )


def ingest_hourly(spark: SparkSession, args: Namespace) -> None:
    """Load whole hours of exports into bronze.hourly_transactions, leaving the other hours of their days alone."""
    bronze_table = _get_lake(spark, args)["bronze.hourly_transactions"]
    exports_df, types = batch.read_batch_source(
        bronze_table, [args.source], args.format
    )
    batch.load_by_arrival(exports_df, bronze_table, args.arrival_column, types=types)


def ingest_responses(spark: SparkSession, args: Namespace) -> None:
    """Load whole days of saved REST pages into bronze.api_transactions, and set failed responses aside."""
    lake = _get_lake(spark, args)
    responses.ingest_responses(
        _read_source(spark, args),
        lake["bronze.api_transactions"],
        lake["quarantine.api_responses"],
    )


def ingest_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into Bronze, recording each micro-batch's progress."""
    lake = _get_lake(spark, args)
    streaming_query = ingestion.ingest_topic(
        args.topic,
        _get_topic_source(args),
        lake,
        _run(args),
        _parse_schema(args) or TRANSACTION,
    )
    monitors.record_progress(streaming_query, lake.root / "progress" / args.topic)


def watch_files(spark: SparkSession, args: Namespace) -> None:
    """Watch a directory and append each new JSON Lines file to a Bronze table exactly once."""
    schema = _parse_schema(args) or EXTENDED_TRANSACTION
    ingestion.ingest_json_files(
        args.source, _get_bronze_table(spark, args), _run(args), schema
    ).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, recording each micro-batch's progress."""
    lake = _get_lake(spark, args)
    monitors.record_progress(
        STREAMING_JOBS[args.job].start(_get_topic_source(args), lake, _run(args)),
        lake.root / "job_progress" / args.job,
    )


def load_customers(spark: SparkSession, args: Namespace) -> None:
    """Write the Silver customer table from a snapshot."""
    _get_lake(spark, args)["silver.customers"].overwrite(
        normalize_customers(_read_source(spark, args))
    )


def load_table(spark: SparkSession, args: Namespace) -> None:
    """Write a Silver table that needs no cleaning, such as stores or products, from files."""
    _get_lake(spark, args)[f"silver.{args.table}"].overwrite(_read_source(spark, args))


def apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge files of the customer database's change log into silver.current_customers."""
    table = _get_lake(spark, args)["silver.current_customers"]
    if args.snapshot:
        snapshot_df = read_source(spark, args.snapshot, source_format=args.format)
        apply.load_snapshot(
            snapshot_df.select("customer_id", *apply.CUSTOMER_ATTRIBUTES), table
        )
    apply.apply_changes(_read_source(spark, args), table)


def erase_customers(spark: SparkSession, args: Namespace) -> None:
    """Remove from silver.transactions who bought, for the customers that the whole change log leaves deleted."""
    tables = [
        _get_lake(spark, args)[f"silver.{name}"]
        for name in ("transactions", "erased_customers")
    ]
    _print_report(
        {"erased_rows": erasure.erase_customers(_read_source(spark, args), *tables)}
    )


def check(spark: SparkSession, args: Namespace) -> int:
    """Run data quality checks on a table and save the results. Exits with status 3 if they block promotion."""
    lake = _get_lake(spark, args)
    df = _get_table(spark, args).read(args.partitions)
    if args.checks:
        suite = _load_suite(args.checks, lake, args.table, args.layer)
    elif (args.layer, args.table) == ("silver", "transactions"):
        suite = suites.silver_transactions_suite(lake["silver.customers"].read())
    else:
        suite = suites.standard_suite(args.table, args.layer, df.columns)
    _, summary = suites.run_and_save(suite, df, lake["quality.results"], args.as_of)
    _print_report(asdict(summary))
    return EXIT_BLOCKED if summary.blocks_promotion else 0


def export_gauges(spark: SparkSession, args: Namespace) -> None:
    """Write the latest result of every check to a new directory in Prometheus text format."""
    gauges.write_gauges(
        gauges.build_check_gauges(_get_lake(spark, args)["quality.results"].read()),
        args.output,
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Process exports through Bronze, Silver and the quality gates to Gold. Reuse a run id to resume a stopped run."""
    lake = _get_lake(spark, args)
    exports_df, types = batch.read_batch_source(
        lake["bronze.transactions"], [args.source], args.format
    )
    config_paths = {
        "load_checks": args.load_checks,
        "silver_checks": args.silver_checks,
    }
    checks = {
        name: _load_suite(path, lake).checks
        for name, path in config_paths.items()
        if path
    }
    customers_df = lake["silver.customers"].read()
    deadlines = dict.fromkeys(STAGES, args.due)
    records = RefreshRun(
        lake,
        exports_df,
        customers_df,
        args.run_id,
        due=deadlines,
        types=types,
        **checks,
    ).run(args.through)
    _print_report({record.stage: record.row_count for record in records})


def breaches(spark: SparkSession, args: Namespace) -> None:
    """List SLA breaches in the lake's run log: stages that ended, or are still open, over 30 minutes past due."""
    _write_or_show(
        sla.find_breaches(read_run_log(_get_lake(spark, args)), datetime.now(UTC)), args
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver from retained Bronze data, correcting timestamps sent in seconds or microseconds."""
    lake = _get_lake(spark, args)
    bronze_table = lake["bronze.transactions"]
    silver_table = lake["silver.transactions"]
    erased_table = lake["silver.erased_customers"]

    def apply_corrections(df: DataFrame) -> DataFrame:
        return corrections.fix_time_units(
            erasure.anonymize_deleted_customers(df, erased_table.read())
            if erased_table.exists()
            else df
        )

    changes_df = corrections.replay_bronze(
        bronze_table, silver_table, apply_corrections, args.since
    )
    _print_report(dict(changes_df.groupBy("change").count().collect()))


def build_star(spark: SparkSession, args: Namespace) -> None:
    """Write the Gold star schema from the Silver transactions, customers, stores and products."""
    lake = _get_lake(spark, args)
    source_dfs = [
        lake[f"silver.{name}"].read()
        for name in ("transactions", "customers", "stores", "products")
    ]
    star.build_star_schema(*source_dfs, lake, args.since)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over a lake, in which a table such as gold.store_daily is named gold_store_daily."""
    _write_or_show(
        adhoc.run_sql(
            spark, args.statement, adhoc.read_lake_tables(_get_lake(spark, args))
        ),
        args,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of source tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Purge a table's date partitions that are older than its layer's retention period."""
    as_of_date = args.as_of or datetime.now(UTC).date()
    _print_report(
        retention.apply_retention(_get_table(spark, args), args.layer, as_of_date)
        .first()
        .asDict()
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files and drop superseded row versions. Blocks its streaming writer until done."""
    file_counts_df = compaction.compact(_get_table(spark, args))
    _print_report(
        file_counts_df.selectExpr(
            "sum(files_before) AS files_before", "sum(files_after) AS files_after"
        )
        .first()
        .asDict()
    )


def cluster(spark: SparkSession, args: Namespace) -> None:
    """Write a Z-ordered copy of a table so that filters on any of the given columns can skip most files."""
    target_table = TABLE_FORMATS[args.table_format](spark, args.target)
    file_stats_df = clustering.write_zordered(
        _get_table(spark, args).read(), target_table, args.columns
    )
    _print_report(
        file_stats_df.selectExpr("count(*) AS files", "sum(row_count) AS rows")
        .first()
        .asDict()
    )


def _get_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.table_format)


def _get_table(spark: SparkSession, args: Namespace) -> Table:
    return _get_lake(spark, args)[f"{args.layer}.{args.table}"]


def _get_bronze_table(spark: SparkSession, args: Namespace) -> Table:
    return TABLE_FORMATS[args.table_format](spark, args.target, PARTITIONING["bronze"])


def _read_source(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_source(spark, args.source, source_format=args.format).drop(SOURCE_FILE)


def _load_suite(
    path: str, lake: Lake, table: str = "transactions", layer: str = "silver"
) -> CheckSuite:
    return suites.build_suite_from_config(
        table,
        layer,
        Location(lake.spark, path).read_json(),
        lambda name: lake[name].read(),
    )


def _parse_schema(args: Namespace) -> StructType | None:
    return StructType.fromDDL(args.schema) if args.schema else None


def _get_topic_source(args: Namespace) -> TopicSource:
    return TopicSource(args.source, args.starting, args.max_messages)


def _run(args: Namespace) -> StreamRunConfig:
    trigger_interval = (
        None if args.available_now else timedelta(seconds=args.trigger_seconds)
    )
    return StreamRunConfig(args.checkpoint, trigger_interval, state_on_disk=True)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _print_report(report: dict) -> None:
    print(json.dumps(report, default=str, ensure_ascii=False))
