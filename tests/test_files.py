import pytest
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from cupel.sources.files import (
    SOURCE_FILE,
    UnsupportedSourceError,
    detect_format,
    detect_format_column,
    read_source,
)
from cupel.sources.inventory import count_files
from tests.support import frame, sort_records, count_spark_jobs, rows, write_file

FORMAT_BY_PATH = {
    "/x/a.json": "json",
    "/x/json/a.csv": "json",
    "/csv/parquet/a": "parquet",
    "/x/csv/": "csv",
    "/x/json": None,
    "/x/a.jsonl": None,
    "/x/a.JSON": None,
}


@pytest.mark.parametrize("path, expected", FORMAT_BY_PATH.items())
def test_detects_format_from_path(spark, path, expected):
    if expected:
        assert detect_format(path) == expected
    else:
        with pytest.raises(UnsupportedSourceError, match=path):
            read_source(spark, path)


def test_detects_format_from_path_column(spark):
    paths_df = frame(spark, "path string", zip(FORMAT_BY_PATH))
    assert rows(paths_df, "path", detect_format_column(col("path"))) == sort_records(
        FORMAT_BY_PATH.items()
    )


def test_json_keeps_malformed_lines_and_skips_partition_discovery(spark, tmp_path):
    # The malformed lines are synthetic.
    write_file(tmp_path / "json/dt=1/a.json", '{"n":1}', "{bad", "", "[]")
    write_file(tmp_path / "json/dt=2/deep/b.txt", '{"n":2,"a.b":{"c":true}}')
    inferred_df = read_source(spark, f"{tmp_path}/json/").drop(SOURCE_FILE)
    assert inferred_df.columns == ["a.b", "n", "_corrupt_record"]
    assert rows(inferred_df) == [
        (None, None, "[]"),
        (None, None, "{bad"),
        (None, 1, None),
        ({"c": True}, 2, None),
    ]

    explicit_schema_df = read_source(
        spark, f"{tmp_path}/json/", StructType.fromDDL("n long")
    )
    assert rows(explicit_schema_df.drop(SOURCE_FILE)) == [(None,), (None,), (1,), (2,)]


def test_json_renames_keys_with_case_or_lineage_column_collisions(spark, tmp_path):
    path = write_file(
        tmp_path / "a.json",
        '{"n":1,"N":2,"_source_file":"sent","list":[{"x":3,"X":4}]}',
    )
    df = read_source(spark, path)
    assert df.columns == [
        "N_",
        "_source_file_",
        "list",
        "n",
        "_corrupt_record",
        SOURCE_FILE,
    ]
    assert rows(df.drop(SOURCE_FILE)) == [(2, "sent", [{"X_": 4, "x": 3}], 1, None)]


def test_empty_json_folder_has_corrupt_record_column(spark, tmp_path):
    assert read_source(spark, str(tmp_path), source_format="json").columns == [
        "_corrupt_record",
        SOURCE_FILE,
    ]


def test_csv_type_inference_is_lossless(spark, tmp_path):
    lines = [
        "n,price,comma,code,yes,day,nothing",
        '1,2,"12,50",007,true,2024-01-15,',
        "-2,2.5,3.5,8,FALSE,2024-02-29,",
    ]
    df = read_source(spark, write_file(tmp_path / "a.csv", *lines)).drop(SOURCE_FILE)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "boolean",
        "date",
        "string",
    ]
    assert rows(df, "n", "price", "comma", "code") == [
        (-2, 2.5, "3.5", "8"),
        (1, 2.0, "12,50", "007"),
    ]


def test_each_csv_file_uses_its_own_header(spark, tmp_path):
    write_file(
        tmp_path / "csv/a.csv", "id,note", '1,"says ""hi"", C:\\"', "2", "3,x,surplus"
    )
    write_file(tmp_path / "csv/later/b c.csv", "note,coupon,id", " y ,SAVE,4")
    write_file(tmp_path / "csv/later/d[1].csv", "", "ID", "5,surplus")
    assert rows(read_source(spark, f"{tmp_path}/csv/"), "id", "note", "coupon") == [
        (1, 'says "hi", C:\\', None),
        (2, None, None),
        (3, "x", None),
        (4, " y ", "SAVE"),
        (5, None, None),
    ]


def test_csv_keeps_columns_with_quoted_empty_or_duplicate_names(spark, tmp_path):
    df = read_source(
        spark,
        write_file(tmp_path / "a.csv", '"a,""b""",,n,N,_source_file', "1,2,3,4,5"),
    )
    assert df.columns == ['a,"b"', "_c1", "n2", "N3", "_source_file4", SOURCE_FILE]
    assert rows(df.drop(SOURCE_FILE)) == [(1, 2, 3, 4, 5)]


def test_spark_job_count_is_independent_of_csv_header_count(spark, tmp_path):
    def count_read_jobs(num_headers):
        for n in range(num_headers):
            write_file(tmp_path / f"{num_headers}/csv/{n}.csv", f"id,own{n}", f"{n},x")
        return count_spark_jobs(
            spark, lambda: rows(read_source(spark, f"{tmp_path}/{num_headers}/csv/"))
        )

    assert count_read_jobs(2) == count_read_jobs(30) > 0


def test_parquet_reads_nested_folders_and_merges_schemas(spark, tmp_path):
    frame(spark, "n long", [(1,)]).write.parquet(f"{tmp_path}/parquet/dt=1")
    frame(spark, "n long, note string", [(2, "x")]).write.parquet(
        f"{tmp_path}/parquet/a/b"
    )
    df = read_source(spark, f"{tmp_path}/parquet/")
    assert rows(df, "n", "note", col(SOURCE_FILE).contains("/a/b/")) == [
        (1, None, False),
        (2, "x", True),
    ]


@pytest.mark.parametrize("source_format", ["json", "parquet", "csv"])
def test_empty_folder_returns_no_rows_and_missing_folder_raises(
    spark, tmp_path, source_format
):
    assert read_source(spark, str(tmp_path), source_format=source_format).count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_source(spark, str(tmp_path / "misspelt"), source_format=source_format)


def test_inventory_detects_format_from_path_relative_to_root(spark, tmp_path):
    root = tmp_path / "json" / "landing"
    write_file(root / "a.csv", "", "id", "1", "2")
    write_file(root / "json/b.csv", "id", "1")
    write_file(root / "c.jsonl", "{}")
    spark.range(5, numPartitions=1).write.parquet(str(root / "exports"))
    actual = rows(
        count_files(spark, str(root)),
        substring_index("source_path", "/part-", 1),
        "format",
        "row_count",
    )
    assert actual == [
        ("/a.csv", "csv", 2),
        ("/c.jsonl", "unsupported", None),
        ("/exports", "parquet", 5),
        ("/json/b.csv", "json", 2),
    ]
