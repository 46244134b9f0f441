"""Inventory a landing directory: report each source's format and row count, and any unreadable paths."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    substr,
    when,
)
from pyspark.sql.types import StructType

from cupel.sources.files import (
    CSV_DIALECT,
    FORMATS,
    SOURCE_FILE,
    decode_json_lines,
    decode_uri,
    detect_format,
    detect_format_column,
    read_source,
    recursive_reader,
)
from cupel.sources.location import Location

UNSUPPORTED = "unsupported"


def path_below(folder: Location, uri: Column) -> Column:
    """Return the relative path of a file under ``folder``, with a leading slash."""
    absolute_path = regexp_replace(decode_uri(uri), "^[^/]*:(//[^/]*)?", "")
    return substr(absolute_path, lit(len(folder.absolute_path().rstrip("/")) + 1))


def count_source(spark: SparkSession, path: str) -> DataFrame:
    """Read a path as a single source and return one row with its format and row count."""
    return read_source(spark, path).agg(
        lit(path).alias("source_path"),
        lit(detect_format(path)).alias("format"),
        count("*").alias("row_count"),
    )


def count_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the format and row count of each file under ``root``, detecting the format from its relative path.

    ``row_count`` is null for unsupported paths and for Parquet files with no readable rows.
    """
    to_relative_path = partial(path_below, Location(spark, root))
    file_uri = col("_metadata.file_path")

    def scan_format(file_format: str) -> DataFrame:
        # File path filters are pushed down to the file listing, so each reader only opens files in its own format.
        format_filter = detect_format_column(to_relative_path(file_uri)) == file_format
        reader = recursive_reader(spark)
        if file_format == "json":
            return decode_json_lines(
                reader.text(root).filter(format_filter), StructType()
            )
        options = (
            {"header": True, **CSV_DIALECT}
            if file_format == "csv"
            else {"ignoreCorruptFiles": True}
        )
        return (
            reader.load(root, file_format, "_unused string", **options)
            .filter(format_filter)
            .select(file_uri.alias(SOURCE_FILE))
        )

    counts_df = (
        reduce(DataFrame.union, map(scan_format, FORMATS)).groupBy(SOURCE_FILE).count()
    )
    files_df = (
        recursive_reader(spark)
        .load(root, "binaryFile")
        .select(file_uri.alias(SOURCE_FILE))
    )
    relative_path = to_relative_path(col(SOURCE_FILE))
    return files_df.join(counts_df, SOURCE_FILE, "left").select(
        relative_path.alias("source_path"),
        coalesce(detect_format_column(relative_path), lit(UNSUPPORTED)).alias("format"),
        coalesce(
            "count", when(detect_format_column(relative_path).isin("json", "csv"), 0)
        ).alias("row_count"),
    )
