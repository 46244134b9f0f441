"""Test helpers for building small inputs and comparing results."""

import json
import math
import uuid
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_epoch_millis(text):
    return round(at(text).timestamp() * 1000)


def frame(spark, schema, records):
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def make_message(offset, arrival_time, payload, topic="transactions", partition=0):
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    return {
        "value": value,
        "topic": topic,
        "partition": partition,
        "offset": offset,
        "timestamp": at(arrival_time),
    }


def rows(result, *columns):
    """Collect a DataFrame or Arrow table as a sorted list of tuples, with nulls first and timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    values = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in result.columns
    ]
    return sort_records(zip(*values))


def sort_records(records):
    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (
            (0, 0)
            if value is None
            else (1, str(value) if isinstance(value, list | dict) else value)
        )

    return sorted(records, key=lambda record: [sort_key(value) for value in record])


def query_duckdb(data_dir, statement):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, comparing floating-point values with a tolerance."""

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(values_match, *pair))
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, statement):
    expected = query_duckdb(data_dir, statement)
    assert df.columns == expected.column_names
    assert_same_rows(rows(df), rows(expected))


def list_data_files(table):
    """Return data file paths relative to the table directory. A rewritten file gets a new name."""
    paths = (
        path.relative_to(table.path) for path in Path(table.path).rglob("*.parquet")
    )
    return {
        str(path)
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def stored_bytes(table):
    """Return the size of each Parquet file under the table directory, including backup copies."""
    return {path: path.stat().st_size for path in Path(table.path).rglob("*.parquet")}


def count_spark_jobs(spark, action):
    """Run the action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator incremented on every row read."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def increment_counter():
        counter.add(1)
        return True

    return df.where(udf(increment_counter, "boolean").asNondeterministic()()), counter


def inject_rewrite_failure(monkeypatch, table):
    """Make table rewrites fail after deleting the old directories and before moving the new ones into place."""

    def fail_swap(_, overwrite_scope, *args):
        table._write_nothing(table._folders(overwrite_scope))
        raise KeyboardInterrupt

    monkeypatch.setattr(table, "_swap_in", fail_swap)


def write_file(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def physical_plan(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )
