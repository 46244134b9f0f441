from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, raise_error
from pyspark.sql.types import StructType

from cupel.operators import merges
from cupel.operators.merges import add_to_totals, upsert
from cupel.sources.delta import partition_predicate
from cupel.sources.evolution import SchemaConflictError, evolve
from cupel.sources.lake import TABLE_FORMATS
from cupel.sources.location import Location
from cupel.sources.scratch import materialize, materialized, get_shared_folder
from cupel.sources.tables import Table
from tests.support import (
    list_data_files,
    frame,
    physical_plan,
    rows,
    inject_rewrite_failure,
    with_read_counter,
    write_file,
)

ONE, TWO, THREE = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture(params=TABLE_FORMATS)
def table(request, spark, tmp_path):
    if request.param == "delta" and "delta" not in spark.conf.get(
        "spark.sql.extensions", ""
    ):
        pytest.skip("The session has no Delta Lake")
    return TABLE_FORMATS[request.param](spark, str(tmp_path / "table"), ["day"])


@pytest.fixture
def parquet_table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), ["day"])
    table.append(frame(spark, "n long, day date", [(1, ONE), (2, TWO)]))
    return table


def test_rerun_replaces_only_target_partitions(spark, table):
    table.replace_partitions(
        frame(spark, "n long, day date", [(1, ONE), (2, ONE), (3, TWO)])
    )
    table.replace_partitions(frame(spark, "n long, day date", [(4, ONE)]), [ONE])
    assert rows(table.read()) == [(3, TWO), (4, ONE)]
    table.replace_partitions(frame(spark, "n long, day date", []), [ONE, THREE])
    assert rows(table.read()) == [(3, TWO)]
    assert table.partitions() == ["2024-01-02"]


def test_overwrite_drops_partitions_missing_from_source(spark, table):
    table.overwrite(frame(spark, "n long, day date", [(1, ONE), (2, None)]))
    assert rows(table.read([None, THREE])) == [(2, None)]
    table.overwrite(frame(spark, "n long, day date", [(3, TWO)]))
    assert rows(table.read()) == [(3, TWO)]


def test_schema_evolution_allows_added_missing_and_widened_columns(spark, table):
    table.append(
        frame(
            spark,
            "n int, device struct<model string>, day date",
            [(1, {"model": "m"}, ONE)],
        )
    )
    wider_schema = "n long, device struct<build int>, note string, day date"
    table.append(frame(spark, wider_schema, [(2**40, {"build": 3}, "x", TWO)]))
    table.append(frame(spark, "note long, day date", [(7, THREE)]))
    assert rows(table.read(), "day", "n", "device", "note") == [
        (ONE, 1, {"model": "m", "build": None}, None),
        (TWO, 2**40, {"model": None, "build": 3}, "x"),
        (THREE, None, None, "7"),
    ]


def test_schema_conflict_raises_and_leaves_table_unchanged(spark, parquet_table):
    files = list_data_files(parquet_table)
    schema = parquet_table.schema()
    with pytest.raises(
        SchemaConflictError, match="'n' is bigint in the table but string"
    ):
        parquet_table.replace_partitions(
            frame(spark, "extra int, n string, day date", [(0, "1", ONE)]), [ONE]
        )
    assert (list_data_files(parquet_table), parquet_table.schema()) == (files, schema)


def test_nested_schema_conflict_reports_full_field_path(spark):
    existing_schema, incoming_schema = (
        StructType.fromDDL(f"device struct<build {name}>")
        for name in ("long", "double")
    )
    with pytest.raises(SchemaConflictError, match="device.build"):
        evolve(existing_schema, incoming_schema)


def test_partition_rewrite_preserves_files_in_other_partitions(spark, parquet_table):
    untouched_files = {
        name for name in list_data_files(parquet_table) if "2024-01-02" in name
    }
    parquet_table.replace_partitions(
        frame(spark, "n long, extra int, day date", [(5, 5, ONE)]), [ONE]
    )
    parquet_table.rewrite([ONE], lambda df: df.withColumn("n", col("n") + 1))
    assert untouched_files < list_data_files(parquet_table)
    assert rows(parquet_table.read(), "n") == [(2,), (6,)]


def test_failed_rewrite_leaves_existing_rows_readable(parquet_table):
    with pytest.raises(Exception, match="executor lost"):
        parquet_table.rewrite(
            [ONE],
            lambda df: df.withColumn("n", raise_error("executor lost").cast("long")),
        )
    assert rows(parquet_table.read()) == [(1, ONE), (2, TWO)]


def test_unpartitioned_table_is_replaced_only_after_successful_write(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    table.overwrite(spark.range(2))
    table.append(spark.range(2, 3))
    with pytest.raises(Exception, match="executor lost"):
        table.overwrite(
            spark.range(1).withColumn("id", raise_error("executor lost").cast("long"))
        )
    assert rows(table.read()) == [(0,), (1,), (2,)]
    table.overwrite(spark.range(7, 8))
    assert rows(table.read()) == [(7,)]
    table.overwrite(spark.range(0))
    assert rows(table.read()) == []


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_directory_with_unmanaged_files_is_read_only(spark, tmp_path, partition_by):
    unmanaged_file = Path(write_file(tmp_path / "day=2024-01-01" / "notes.txt", "keep"))
    table = Table(spark, str(tmp_path), partition_by)
    source_df = frame(spark, "n long, day date", [(1, ONE)])
    for operation, argument in (
        (table.overwrite, source_df),
        (table.admit, source_df),
        (table.clear_partitions, [ONE]),
    ):
        with pytest.raises(ValueError, match="can only be read"):
            operation(argument)
    assert sorted(tmp_path.rglob("*")) == [unmanaged_file.parent, unmanaged_file]


def test_append_does_not_commit_temporary_files_from_killed_append(
    spark, parquet_table
):
    spark.range(9, 10).toDF("n").write.parquet(
        f"{parquet_table.path}/_temporary/0/task_1/day=2024-01-01"
    )
    parquet_table.append(frame(spark, "n long, day date", [(9, ONE)]))
    assert rows(parquet_table.read()) == [(1, ONE), (2, TWO), (9, ONE)]


def test_rewrite_interrupted_between_delete_and_move_loses_no_rows(
    spark, parquet_table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_rewrite_failure(patch, parquet_table)
        parquet_table.rewrite([ONE, TWO], lambda df: df)
    assert rows(parquet_table.read()) == [(1, ONE), (2, TWO)]
    assert rows(parquet_table.read([ONE, THREE])) == [(1, ONE)]

    for n in (3, 4):
        Table(spark, parquet_table.path, ["day"]).append(
            frame(spark, "n long, day date", [(n, ONE)])
        )
    assert rows(parquet_table.read()) == [(1, ONE), (2, TWO), (3, ONE), (4, ONE)]


def test_partition_values_cannot_cause_path_traversal(parquet_table, tmp_path):
    external_file = tmp_path / "neighbour" / "keep.txt"
    external_file.parent.mkdir()
    external_file.touch()
    parquet_table.clear_partitions(["2024-01-01/../../neighbour", "*"])
    assert external_file.exists()
    assert parquet_table.read().count() == 2


def test_table_layout_is_compatible_with_plain_spark_parquet(
    spark, parquet_table, tmp_path
):
    spark.read.parquet(parquet_table.path).write.partitionBy("day").parquet(
        str(tmp_path / "plain")
    )
    assert rows(Table(spark, str(tmp_path / "plain"), ["day"]).read([TWO])) == [
        (2, TWO)
    ]


@pytest.mark.parametrize("limits", [(), ("MAX_BROADCAST_ROWS",)])
@hypothesis_settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 4), st.integers(0, 5)), max_size=8),
        min_size=2,
        max_size=3,
    )
)
def test_upsert_keeps_highest_version_regardless_of_order_or_retries(
    spark, tmp_path_factory, limits, batches
):
    table = Table(spark, str(tmp_path_factory.mktemp("upserts")), ["bucket"])
    with pytest.MonkeyPatch.context() as patch:
        for name in limits:
            patch.setattr(merges, name, 0)
        for batch in [*batches, batches[0]]:
            records = [(key, version, key % 2) for key, version in batch]
            upsert(
                table,
                frame(spark, "key int, version int, bucket int", records),
                ["key"],
                ["version"],
            )
    assert rows(table.read(), "key", "version") == sorted(
        dict(sorted(sum(batches, []))).items()
    )


def test_small_upsert_into_large_table_shuffles_only_source_keys(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path / "table"), ["day"])
    schema = "key int, version int, first int, day date"
    upsert(
        table,
        frame(spark, schema, [(key, 1, 1, ONE) for key in (None, 1, 2, 3)]),
        ["key"],
        ["version"],
    )
    plans, swap_in = [], table._swap_in
    monkeypatch.setattr(
        table,
        "_swap_in",
        lambda df, *args: (plans.append(physical_plan(df)), swap_in(df, *args)),
    )

    changes = [
        (None, 2, 2, ONE),
        (1, 2, 2, ONE),
        (1, 3, 2, ONE),
        (2, 0, 2, ONE),
        (4, 1, 2, TWO),
    ]
    upsert(
        table, frame(spark, schema, changes), ["key"], ["version"], set_once=["first"]
    )
    assert rows(table.read()) == [
        (None, 2, 1, ONE),
        (1, 3, 1, ONE),
        (2, 1, 1, ONE),
        (3, 1, 1, ONE),
        (4, 1, 2, TWO),
    ]
    assert "BroadcastHashJoin LeftAnti" in plans[0]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_upsert_rewrites_only_changed_partitions(
    spark, lake, monkeypatch, broadcast_rows
):
    def upsert_records(*records):
        upsert(
            table,
            frame(spark, "key int, version int, event_date date", records),
            ["key"],
            ["version"],
        )

    table = lake["silver.transactions"]
    upsert_records((1, 5, ONE), (2, 5, None), (3, 5, None))
    untouched_files = {name for name in list_data_files(table) if "2024-01-01" in name}
    monkeypatch.setattr(merges, "MAX_BROADCAST_ROWS", broadcast_rows)

    changes = [(1, 4, ONE), (2, 6, None), (4, 1, TWO), (4, 2, TWO)]
    upsert_records(*changes)
    files_after_upsert = list_data_files(table)
    upsert_records(*changes)
    assert rows(table.read()) == [(1, 5, ONE), (2, 6, None), (3, 5, None), (4, 2, TWO)]
    assert untouched_files < files_after_upsert == list_data_files(table)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_upsert_rescans_source_only_when_changing_non_empty_table(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    def upsert_and_count_scans(*records):
        source_df, counter = with_read_counter(
            frame(spark, "key int, version int, day date", records)
        )
        upsert(table, source_df, ["key"], ["version"])
        return counter.value / len(records)

    table = Table(spark, str(tmp_path / "table"), ["day"])
    monkeypatch.setattr(merges, "MAX_BROADCAST_ROWS", broadcast_rows)
    first_batch = [(1, 1, ONE), (2, 1, ONE)]
    second_batch = [(1, 2, ONE), (3, 1, TWO)]
    assert [
        upsert_and_count_scans(*batch)
        for batch in (first_batch, second_batch, second_batch)
    ] == [1, 2, 1]
    assert rows(table.read()) == [(1, 2, ONE), (2, 1, ONE), (3, 1, TWO)]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_upsert_handles_nulls_ties_duplicates_and_empty_input(
    spark, tmp_path, monkeypatch, no_broadcasts, broadcast_rows
):
    def upsert_batch(batch_id, df):
        tagged_df = df.withColumns(
            {"first": lit(batch_id).cast("int"), "last": lit(batch_id).cast("int")}
        )
        return sorted(
            upsert(table, tagged_df, ["key"], ["version"], set_once=["first"]), key=str
        )

    table = Table(spark, str(tmp_path / "table"), ["day"])
    schema = "key int, version int, day date"
    monkeypatch.setattr(merges, "MAX_BROADCAST_ROWS", broadcast_rows)
    initial_df = frame(
        spark,
        schema,
        [(None, 1, ONE), (1, None, ONE), (2, 5, ONE), (3, 5, TWO), (4, None, None)] * 2,
    )
    changes = [
        (None, 2, ONE),
        (1, None, ONE),
        (2, None, ONE),
        (3, 5, TWO),
        (4, 0, None),
        (5, None, ONE),
        (6, 1, THREE),
    ]
    empty_dfs = [
        initial_df.limit(0),
        materialize(initial_df).filter("key < 0").distinct(),
    ]

    assert [upsert_batch(0, df) for df in empty_dfs] == [[], []]
    assert upsert_batch(None, initial_df) == [ONE, TWO, None]
    assert upsert_batch(2, frame(spark, schema, changes * 2)) == [ONE, TWO, THREE, None]
    assert [upsert_batch(3, df) for df in empty_dfs] == [[], []]
    assert rows(table.read(), "key", "version", "first", "last") == [
        (None, 2, None, 2),
        (1, None, None, None),
        (2, 5, None, None),
        (3, 5, None, None),
        (4, 0, None, 2),
        (5, None, 2, 2),
        (6, 1, 2, 2),
    ]


def test_upsert_repopulates_cleared_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), ["day"])
    schema = "key int, version int, day date"
    upsert(table, frame(spark, schema, [(1, 5, ONE)]), ["key", "day"], ["version"])
    table.clear_partitions([ONE])
    assert upsert(
        table,
        frame(spark, schema, [(1, 1, ONE), (1, 2, ONE)]),
        ["key", "day"],
        ["version"],
    ) == [ONE]
    assert rows(table.read()) == [(1, 2, ONE)]


def test_interrupted_upsert_can_be_retried(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path / "table"), ["day"])
    schema = "key int, version int, day date"
    upsert(
        table,
        frame(spark, schema, [(1, 1, ONE), (2, 5, ONE), (3, 1, ONE)]),
        ["key"],
        ["version"],
    )
    source_df = frame(spark, schema, [(1, 2, ONE), (2, 4, ONE)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_rewrite_failure(patch, table)
        upsert(table, source_df, ["key"], ["version"])
    upsert(table, source_df, ["key"], ["version"])
    assert rows(table.read()) == [(1, 2, ONE), (2, 5, ONE), (3, 1, ONE)]


def test_append_once_completes_partial_batch_without_duplicates(
    spark, tmp_path, monkeypatch
):
    def reopen_table():
        return Table(spark, str(tmp_path / "table"), ["day"])

    def fail_on_second_partition(file, target):
        if "2024-01-02" in target.path:
            raise OSError("stopped")
        move_to(file, target)

    batch_df = frame(spark, "n long, day date", [(1, ONE), (2, TWO)])
    move_to = Location.move_to
    reopen_table().admit_stream(batch_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", fail_on_second_partition)
        reopen_table().append_once(batch_df, "stream", 1)
    assert rows(reopen_table().read()) == [(1, ONE)]

    table = reopen_table()
    for batch_id in (1, 1, 10, 11):
        table.append_once(batch_df, "stream", batch_id)
    assert rows(spark.read.parquet(table.path)) == [(1, ONE)] * 3 + [(2, TWO)] * 3
    assert len(list((tmp_path / "table/_batches").iterdir())) == 2


def test_add_to_totals_applies_each_batch_once(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), ["day"])
    batches = {
        "a": [(None, ONE, 1), (None, ONE, 2), (1, TWO, 5)],
        "b": [(None, ONE, 10), (2, ONE, 7)],
        "c": [],
    }
    for batch_id in "aabbc":
        add_to_totals(
            table,
            frame(spark, "key int, day date, n long", batches[batch_id]),
            ["key", "day"],
            batch_id,
        )
    assert rows(table.read(), "key", "day", "n") == [
        (None, ONE, 13),
        (1, TWO, 5),
        (2, ONE, 7),
    ]


def test_delta_partition_predicate_matches_only_given_values(spark):
    df = frame(spark, "name string", [("a",), ("it's \\",), (None,), ("other",)])
    assert rows(df.filter(partition_predicate("name", ["a", "it's \\", None]))) == [
        (None,),
        ("a",),
        ("it's \\",),
    ]
    assert rows(df.filter(partition_predicate("name", []))) == []


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert (
        Path(get_shared_folder(spark).absolute_path())
        in Path(file.removeprefix("file://")).parents
    )


def test_materialized_context_deletes_files_on_exit(spark):
    with materialized(spark.range(3, numPartitions=1)) as materialized_df:
        file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.parent.parent.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
