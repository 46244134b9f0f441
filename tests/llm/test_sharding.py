import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, octet_length

from cupel.llm import queries
from cupel.llm.sharding import ShardPlan, assign_shards, write_shards
from cupel.operators import joins
from cupel.sources.datasets import read_table
from tests.llm.support import documents, edge_case_documents
from tests.support import frame, sort_records, rows


def min_shard_capacity(sizes, shards):
    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), min_capacity(end, remaining_shards - 1))
            for end in range(start + 1, len(sizes) + 1)
        )

    return min_capacity(0, shards)


def assign_shards_by_text(df, shards=4):
    return assign_shards(df, col("text"), octet_length("text"), col("doc_id"), shards)


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "seed, key_bits, shards", [(0, 63, 5), (1, 56, 8), (2, 12, 3), (3, 63, 1)]
)
def test_capacity_is_minimal_over_contiguous_partitions(spark, seed, key_bits, shards):
    rng = random.Random(seed)
    keys = sorted({rng.getrandbits(key_bits) for _ in range(120)})
    sizes = [rng.randint(1, 100) ** 2 for _ in keys]
    groups_df = frame(spark, "key long, size long", zip(keys, sizes))
    plan = ShardPlan.of(groups_df, shards)
    assignments = sorted(
        (plan.moved.get(key, key), *rest)
        for key, *rest in rows(plan.add_shard(groups_df))
    )
    _, sizes, shard_ids = map(list, zip(*assignments))
    shard_sizes = [
        sum(size for size, shard_id in zip(sizes, shard_ids) if shard_id == shard)
        for shard in range(shards)
    ]
    assert shard_ids == sorted(shard_ids) and sum(shard_sizes) == sum(sizes)
    assert max(shard_sizes) == plan.capacity == min_shard_capacity(sizes, shards)


def test_skewed_group_is_not_split_and_other_shards_are_balanced(spark):
    records = [(n, "same" if n % 3 == 0 else f"{n:04}") for n in range(1_050)]
    single_partition_df, multi_partition_df = (
        assign_shards_by_text(documents(spark, records, partitions=count), shards=8)
        for count in (1, 5)
    )
    assignments = rows(single_partition_df, "doc_id", "shard", "slot")
    assert Counter(shard for _, shard, _ in assignments) == {0: 350} | dict.fromkeys(
        range(1, 8), 100
    )
    assert_contiguous_slots(row[1:] for row in assignments)
    assert assignments == rows(multi_partition_df, "doc_id", "shard", "slot")


def test_hot_key_rows_are_numbered_across_multiple_stripes(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    records = [(None, None)] * 100 + [(n, str(n)) for n in range(200)]
    assignments = rows(
        assign_shards_by_text(documents(spark, records, partitions=4), shards=1),
        "doc_id",
        "shard",
        "slot",
    )
    assert_contiguous_slots(row[1:] for row in assignments)
    assert assignments[99][2] - assignments[0][2] > 99


def test_shards_are_balanced_when_large_groups_fit_in_a_shard(spark):
    records = [(n, f"{n % 3:04}" if n < 2_400 else f"{n:04}") for n in range(8_000)]
    assert Counter(
        rows(assign_shards_by_text(documents(spark, records), shards=8), "shard")
    ) == {(n,): 1_000 for n in range(8)}


@pytest.mark.parametrize(
    "records",
    [edge_case_documents(), edge_case_documents()[:1], []],
    ids=["odd", "one", "empty"],
)
def test_edge_case_rows_get_slots_and_preserve_columns(spark, records):
    input_df = documents(spark, records).withColumns(
        {"slot": lit("old"), "a.b": lit(1)}
    )
    sharded_df = assign_shards_by_text(input_df)
    assignments = rows(sharded_df, "doc_id", "text", "shard", "slot", "key")
    assert sharded_df.columns == [*input_df.drop("slot").columns, "shard", "slot"]
    assert [(*row[:2], row[4]) for row in assignments] == sort_records(
        (*record, "extra") for record in records
    )
    assert len({row[1:3] for row in assignments}) == len({text for _, text in records})
    assert_contiguous_slots(row[2:4] for row in assignments)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards_by_text(documents(spark, [(n, f"{n:03}") for n in range(40)])),
        str(tmp_path / "shards"),
    )
    for shard in range(4):
        files = sorted(Path(tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert sum(
            (pq.ParquetFile(file).read()["slot"].to_pylist() for file in files), []
        ) == list(range(10))


def test_query_balances_bytes_and_colocates_duplicate_texts(spark, sample_dir):
    texts = dict(
        rows(
            read_table(spark, sample_dir, "documents"),
            "doc_id",
            col("text").cast("binary"),
        )
    )
    result = rows(queries.document_shards(spark, sample_dir))
    shard_sizes = Counter()
    group_sizes = Counter()
    assert [row[:4] for row in result] == [
        (n, len(text) + 1, zlib.crc32(text), "bytes") for n, text in texts.items()
    ]
    for doc_id, size, _, _, shard, _, _ in result:
        shard_sizes[shard] += size
        group_sizes[texts[doc_id], shard] += size
    assert sorted(shard_sizes) == list(range(8)) and len(group_sizes) == len(
        set(texts.values())
    )
    assert max(shard_sizes.values()) <= shard_sizes.total() / 8 + max(
        group_sizes.values()
    )
    assert_contiguous_slots(row[4:6] for row in result)
