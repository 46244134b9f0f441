"""Read raw JSON Lines, Parquet and CSV files from nested directories. Malformed lines never fail a read."""

import re
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_and,
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring,
    transform,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cupel.functions.conversion import NESTED_TYPES, UNREADABLE, columns_as
from cupel.functions.payloads import STRICT_JSON, with_payload
from cupel.functions.text import (
    column_named,
    first_matching_condition_name,
    is_not_blank,
)
from cupel.operators.joins import lookup_join
from cupel.session import settings
from cupel.sources.evolution import SchemaConflictError, evolve, deduplicate_field_names
from cupel.sources.scratch import materialize
from cupel.sources.tables import empty_dataframe

# In order of precedence: the first format that matches a path's extension or one of its directory names is used.
FORMATS = ("json", "parquet", "csv")

SOURCE_FILE = "_source_file"
CORRUPT_RECORD = "_corrupt_record"
_ADDED_COLUMNS = (SOURCE_FILE, CORRUPT_RECORD, UNREADABLE)

# Quotes inside a quoted CSV field are escaped by doubling, and backslashes are literal.
CSV_DIALECT = {"escape": '"'}
_CSV_FIELD = r',("(?:[^"]|"")*+"|[^,]*+)'

# Candidate types for CSV schema inference, narrowest first, each with the pattern its values must match.
# Numbers with leading zeros remain strings, since they are usually codes.
_CSV_TYPES = (
    (LongType(), r"-?(0|[1-9][0-9]{0,17})"),
    (DoubleType(), r"-?(0|[1-9][0-9]{0,17})(\.[0-9]++)?([eE][+-]?[0-9]{1,2})?"),
    (BooleanType(), r"(?i:true|false)"),
    (DateType(), r"[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    (
        TimestampType(),
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9:.]{5,15}(Z|[+-][0-9:]{2,5})?",
    ),
)


class UnsupportedSourceError(ValueError):
    """Raised when a path or format name does not resolve to JSON, Parquet or CSV."""


def detect_format(path: str) -> str:
    """Detect the file format from a path. Matching is case-sensitive, and file contents are never inspected."""
    for file_format in FORMATS:
        if path.endswith(f".{file_format}") or f"/{file_format}/" in path:
            return file_format
    raise UnsupportedSourceError(
        f"Cannot tell the format of {path}; name one of {', '.join(FORMATS)}"
    )


def detect_format_column(path: Column) -> Column:
    """Apply the ``detect_format`` rules to a column of paths, returning null for unsupported paths."""
    return first_matching_condition_name(
        {fmt: path.endswith(f".{fmt}") | path.contains(f"/{fmt}/") for fmt in FORMATS}
    )


def recursive_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader with recursive file lookup, which disables partition discovery on paths such as ``dt=...``."""
    return spark.read.option("recursiveFileLookup", "true")


def read_source(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    source_format: str | None = None,
) -> DataFrame:
    """Read every file under a path, recording each row's file path in ``_source_file``.

    The format is detected from the path by default. If no schema is given, it is inferred from all files, and
    JSON lines that are not valid objects are preserved in ``_corrupt_record``. An empty directory yields no rows.
    """
    readers = {"json": _read_json, "parquet": _read_parquet, "csv": _read_csv}
    file_format = source_format or detect_format(path)
    if file_format not in readers:
        raise UnsupportedSourceError(
            f"Cannot read {path} as {file_format}; name one of {', '.join(FORMATS)}"
        )
    return readers[file_format](spark, path, schema)


def read_raw(
    spark: SparkSession,
    paths: Sequence[str],
    source_format: str,
    known_schema: StructType,
    verbatim_columns: Sequence[str] = (),
    infer: bool = True,
) -> tuple[DataFrame, StructType]:
    """Read JSON or CSV values as strings and return the DataFrame with its target schema.

    Columns matching ``known_schema`` case-insensitively use its names and types, so one bad value cannot affect how
    other rows are read. Other columns are inferred from all files, or dropped if ``infer`` is false. Nested JSON
    columns are already typed if all values are compatible. JSON numbers in ``verbatim_columns`` keep their source text.
    """
    fields_by_name = {field.name.lower(): field for field in known_schema}
    if source_format == "csv":
        df = _read_csv_fields(spark, list(paths))
        new_cols = [
            column_named(name)
            for name in df.drop(SOURCE_FILE).columns
            if name.lower() not in fields_by_name
        ]
        inferred_schema = (
            _infer_types(df.select(*new_cols)) if infer and new_cols else StructType()
        )
    else:
        json_schema = _record_fields(
            _infer_json(spark, list(paths)) if infer else known_schema
        )
        read_schema = StructType(
            [
                _resolve_read_field(f, fields_by_name.get(f.name.lower()))
                for f in json_schema
            ]
        )
        df = decode_json_lines(
            recursive_reader(spark).text(list(paths)),
            with_corrupt_record(read_schema),
            verbatim_columns,
        )
        inferred_schema = deduplicate_field_names(json_schema, _ADDED_COLUMNS)

    fields_by_name = {
        field.name.lower(): field for field in inferred_schema
    } | fields_by_name
    columns, target_schema = [], StructType()
    for field in df.drop(*_ADDED_COLUMNS).schema:
        if target := fields_by_name.get(field.name.lower()):
            columns.append(column_named(field.name).alias(target.name))
            target_schema.add(
                target.name,
                (
                    field if isinstance(field.dataType, NESTED_TYPES) else target
                ).dataType,
            )
    metadata_columns = [name for name in df.columns if name in _ADDED_COLUMNS]
    return df.select(*columns, *metadata_columns), (
        target_schema if infer else _record_fields(known_schema)
    )


def _resolve_read_field(
    inferred_field: StructField, known_field: StructField | None
) -> StructField:
    """Keep a nested field's inferred type unless it conflicts with the known type. Read other fields as strings."""
    if isinstance(inferred_field.dataType, NESTED_TYPES):
        with suppress(SchemaConflictError):
            evolve(
                StructType([known_field] if known_field else []),
                StructType([inferred_field]),
            )
            return inferred_field
    return StructField(inferred_field.name, StringType())


def decode_json_lines(
    lines_df: DataFrame, schema: StructType, verbatim_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse each non-blank line of a batch or streaming text scan as a JSON record.

    Keys that differ only in case get underscores appended, since they would collide as table columns. Numbers in
    the string fields listed in ``verbatim_columns`` keep their source text.
    """
    record_schema = _record_fields(schema)
    parsed_df = with_payload(
        _with_source_file(lines_df).filter(is_not_blank(F.col("value"))),
        "value",
        record_schema,
    )
    output_schema = deduplicate_field_names(record_schema, _ADDED_COLUMNS)
    columns = {field.name: F.col("record")[field.name] for field in output_schema}
    for name in verbatim_columns:
        if name in columns and output_schema[name].dataType == StringType():
            columns[name] = _restore_number_literal(columns[name], name, F.col("value"))
    corrupt_record = when(F.col("payload").isNull(), F.col("value")).alias(
        CORRUPT_RECORD
    )
    renamed_df = parsed_df.withColumn(
        "record", F.col("payload").cast(output_schema.toNullable())
    )
    records_df = renamed_df.select(
        *[col.alias(name) for name, col in columns.items()], corrupt_record, SOURCE_FILE
    )
    return (
        records_df
        if CORRUPT_RECORD in schema.names
        else records_df.drop(CORRUPT_RECORD)
    )


def _restore_number_literal(text: Column, key: str, line: Column) -> Column:
    """Undo Spark's reformatting of a JSON number with a fraction or exponent, which always yields a decimal point."""
    literal = regexp_extract(line, rf'"{re.escape(key)}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    is_reformatted = text.contains(".") & (
        literal.try_cast("double") == text.try_cast("double")
    )
    return when(is_reformatted, literal).otherwise(text)


def with_corrupt_record(schema: StructType) -> StructType:
    """Return the schema with a ``_corrupt_record`` field to capture malformed JSON lines."""
    return _record_fields(schema).add(CORRUPT_RECORD, StringType())


def _record_fields(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.name != CORRUPT_RECORD])


def _try_scan(scan: Callable[[], DataFrame]) -> DataFrame | None:
    """Run a scan with schema inference, returning None if there are no files to infer from."""
    try:
        return scan()
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def _empty_source_df(spark: SparkSession, schema: StructType | None) -> DataFrame:
    return empty_dataframe(
        spark, StructType([*(schema or []), StructField(SOURCE_FILE, StringType())])
    )


def _with_source_file(df: DataFrame) -> DataFrame:
    return df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def _read_json(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    lines_df = recursive_reader(spark).text(path)
    return decode_json_lines(
        lines_df,
        with_corrupt_record(_infer_json(spark, path)) if schema is None else schema,
    )


def _infer_json(spark: SparkSession, paths: str | list[str]) -> StructType:
    # JSON keys are case-sensitive. Without this setting, Spark fails on keys that differ only in case.
    with settings(spark, {"spark.sql.caseSensitive": "true"}):
        df = _try_scan(
            lambda: recursive_reader(spark).options(**STRICT_JSON).json(paths)
        )
    return StructType() if df is None else df.schema


def _read_parquet(
    spark: SparkSession, path: str, schema: StructType | None
) -> DataFrame:
    raw_df = _try_scan(lambda: recursive_reader(spark).parquet(path, mergeSchema=True))
    if raw_df is None:
        return _empty_source_df(spark, schema)
    df = _with_source_file(raw_df)
    return (
        df if schema is None else df.select(*columns_as(df.schema, schema), SOURCE_FILE)
    )


def _read_csv(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    raw_df = _read_csv_fields(spark, path)
    if schema is None and raw_df.columns != [SOURCE_FILE]:
        schema = _infer_types(raw_df.drop(SOURCE_FILE))
    return raw_df.select(
        *columns_as(raw_df.schema, schema or StructType()), SOURCE_FILE
    )


def _read_csv_fields(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read CSV fields as strings, aligning columns by header name across files with different layouts."""
    headers_df = materialize(_read_csv_headers(spark, paths))
    names_df = headers_df.select(
        SOURCE_FILE,
        size("names").alias("width"),
        posexplode("names").alias("place", "name"),
    )
    aggregations = (
        F.min(struct(SOURCE_FILE, "place", "name")),
        F.min("place"),
        F.max("place"),
        F.min("width"),
    )
    col_stats = sorted(
        row[1:] for row in names_df.groupBy(lower("name")).agg(*aggregations).collect()
    )
    if not col_stats:
        return _empty_source_df(spark, None)

    names = [first["name"] for first, *_ in col_stats]
    width = 1 + max(max_pos for _, _, max_pos, _ in col_stats)
    string_schema = StructType(
        [StructField(name, StringType()) for name in names[:width]]
    )
    raw_df = _with_source_file(
        recursive_reader(spark)
        .options(header=True, **CSV_DIALECT)
        .csv(paths, string_schema)
    )
    if all(
        min_pos == max_pos and min_width == len(names)
        for _, min_pos, max_pos, min_width in col_stats
    ):
        return raw_df

    # Spark reads CSV columns by position, so realign each row using its own file's header.
    lowercase_names = transform("names", lambda name: lower(name))
    positions = transform(
        lit(names),
        lambda name: array_position(lowercase_names, lower(name)).cast("int") - 1,
    )
    positional_names = [f"_{position}" for position in range(width)]
    layouts_df = headers_df.select(SOURCE_FILE, positions.alias("places"))
    joined_df = lookup_join(
        raw_df.toDF(*positional_names, SOURCE_FILE), layouts_df, SOURCE_FILE
    )
    aligned_columns = [
        get("fields", F.col("places")[index]).alias(name)
        for index, name in enumerate(names)
    ]
    return joined_df.withColumn("fields", array(*positional_names)).select(
        *aligned_columns, SOURCE_FILE
    )


def _read_csv_headers(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Parse each file's first non-blank line into ``names``, suffixing empty or duplicate names with their position."""
    first_blocks_df = (
        recursive_reader(spark)
        .text(paths)
        .filter(F.col("_metadata.file_block_start") == 0)
    )
    lines_df = _with_source_file(first_blocks_df.filter(is_not_blank(F.col("value"))))
    indexed_df = lines_df.withColumn("position", monotonically_increasing_id())
    # Spark uses a sort-based aggregate here, so group by the hash to avoid comparing full paths.
    first_lines_df = indexed_df.groupBy(xxhash64(SOURCE_FILE)).agg(
        min_by(struct(SOURCE_FILE, "value"), "position")
    )

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike('^".*"$'), unescaped).otherwise(field)

    def deduplicate_name(name: Column, position: Column) -> Column:
        all_names = concat(F.col("names"), lit(list(_ADDED_COLUMNS)))
        is_duplicate = (
            size(F.filter(all_names, lambda other: lower(other) == lower(name))) > 1
        )
        prefix = when(name == "", "_c").when(is_duplicate, name)
        return coalesce(concat(prefix, position.cast("string")), name)

    header_names = transform(
        regexp_extract_all(concat(lit(","), "value"), lit(_CSV_FIELD)), unquote
    )
    headers_df = (
        first_lines_df.toDF("hash", "line")
        .select("line.*")
        .withColumn("names", header_names)
    )
    return headers_df.select(
        SOURCE_FILE, transform("names", deduplicate_name).alias("names")
    )


def decode_uri(uri: Column) -> Column:
    """Decode the percent-encoding that Spark applies to file paths."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def _infer_types(df: DataFrame) -> StructType:
    """Infer the narrowest type that fits all values of each string column.

    Spark's built-in inference can treat ``12,50`` as a number and then load it as null, which would hide bad values.
    """
    # Explode to one row per value so a single expression handles any number of columns.
    values_df = df.select(
        posexplode(array(*map(column_named, df.columns))).alias("position", "text")
    )
    masks = dict(
        values_df.dropna()
        .groupBy("position")
        .agg(bit_and(_compatible_types_mask(F.col("text"))))
        .collect()
    )
    inferred_schema = StructType()
    for position, name in enumerate(df.columns):
        candidates = [
            data_type
            for bit, (data_type, _) in enumerate(_CSV_TYPES)
            if masks.get(position, 0) >> bit & 1
        ]
        inferred_schema.add(name, candidates[0] if candidates else StringType())
    return inferred_schema


def _compatible_types_mask(text: Column) -> Column:
    """Return a bitmask of the ``_CSV_TYPES`` that are compatible with the value."""
    # The first character rules out most free text, which avoids evaluating every regex.
    mask = when(~substring(text, 1, 1).isin(*"-0123456789tTfF"), 0)
    for bit, (data_type, pattern) in enumerate(_CSV_TYPES):
        is_compatible = (
            text.rlike(rf"\A{pattern}\z") & text.try_cast(data_type).isNotNull()
        )
        # An integer is also a valid double, the next candidate type, so set both bits.
        mask = mask.when(is_compatible, 0b11 if data_type == LongType() else 1 << bit)
    return mask.otherwise(0)
