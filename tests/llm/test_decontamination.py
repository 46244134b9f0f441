import random
import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from cupel.llm import positional_index, queries, sql
from cupel.llm.decontamination import Decontaminator
from cupel.llm.positional_index import PositionalIndex
from cupel.operators import joins
from cupel.session import settings
from tests.llm.support import documents, edge_case_documents, extract_words
from tests.support import assert_matches_sql, frame, sort_records, physical_plan, rows

ITEM_SCHEMA = "item_id long, text string"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(records, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = extract_words(text, WORD)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    for doc_id, text in records:
        words = extract_words(text, WORD)
        hit_positions = set()
        matched_item_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    hit_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(matched_item_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def report(spark, records, items):
    report_df = Decontaminator(documents(spark, items, ITEM_SCHEMA)).report(
        documents(spark, records)
    )
    return rows(report_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def numbered(prefix, count):
    return " ".join(f"{prefix}{n}" for n in range(count))


@pytest.mark.parametrize("slop, lists", [(0, 3), (2, 2)])
def test_phrase_and_proximity_search_matches_brute_force(
    spark, no_broadcasts, monkeypatch, slop, lists
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(positional_index, "_PLACES_PER_SALT", 20)
    rng = random.Random(slop)
    texts = [
        rng.choices("abcdefg", range(1, 8), k=rng.randint(0, 40)) for _ in range(30)
    ]
    phrases = [rng.choices("abcdefgh", k=rng.randint(1, 4)) for _ in range(30)]

    def matches_at(phrase, words, start):
        within_slop = (
            word in words[max(position - slop, 0) : position + slop + 1]
            for position, word in enumerate(phrase, start)
        )
        return words[start] == phrase[0] and all(within_slop)

    index = PositionalIndex.build(
        documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    )
    phrases_df = frame(
        spark,
        "label long, phrase array<string>",
        [*enumerate(phrases), (-1, []), (-2, None)],
    )
    assert rows(index.search(phrases_df, slop, lists), "doc_id", "start", "label") == [
        (doc_id, start, label)
        for doc_id, words in enumerate(texts)
        for start in range(len(words))
        for label, phrase in enumerate(phrases)
        if matches_at(phrase, words, start)
    ]


def test_search_spreads_skewed_phrase_across_tasks(spark, no_broadcasts):
    text = when(col("id") % 100 > 0, "all rights reserved").otherwise(
        "some rights reserved"
    )
    index = PositionalIndex.build(
        spark.range(200_000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    phrases_df = frame(
        spark,
        "label long, phrase array<string>",
        [(1, ["all", "rights"]), (2, ["some", "rights"])],
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts = rows(
            index.search(phrases_df).groupBy("label", spark_partition_id()).count()
        )
    skewed_phrase_counts = [count for label, _, count in partition_counts if label == 1]
    assert sum(skewed_phrase_counts) == 198_000 and max(
        skewed_phrase_counts
    ) < 0.5 * sum(skewed_phrase_counts)
    assert [count for label, _, count in partition_counts if label == 2] == [2_000]


def test_contamination_threshold_is_five_percent_and_overlapping_ngrams_count_once(
    spark,
):
    item = numbered("q", 15)
    texts = [
        f"{item} {numbered('x', 285)}",
        f"{item} {numbered('x', 286)}",
        numbered("q", 12),
        f"x {item}; y {item}",
    ]
    decontaminator = Decontaminator(frame(spark, ITEM_SCHEMA, [(1, item)]))
    input_df = documents(spark, list(enumerate(texts)))
    assert rows(
        decontaminator.report(input_df), "doc_id", "n_hit", "spans", "contaminated"
    ) == [
        (0, 15, [{"start": 0, "end": 15}], True),
        (1, 15, [{"start": 0, "end": 15}], False),
        (2, 0, [], False),
        (3, 30, [{"start": 1, "end": 16}, {"start": 17, "end": 32}], True),
    ]
    assert rows(decontaminator.drop_contaminated(input_df)) == rows(
        input_df.where("doc_id IN (1, 2)")
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    records = [
        *edge_case_documents(),
        (20, "É-É"),
        (21, "ΟΔΟΣ.Α"),
        (22, "a " * 3_000),
        (23, "don't_STOP"),
    ]
    items = [
        (1, None),
        (2, "?!"),
        (3, "wORD"),
        (4, "É é"),
        (5, "ΟΔΟΣ Α"),
        (6, "a " * 20),
        (7, "DON T stop"),
    ]
    items += [
        (None, records[5][1]),
        *[(10, records[7][1])] * 2,
        (9, records[7][1]),
        (11, records[9][1]),
    ]
    items += [(12, records[11][1][-300:])]
    assert report(spark, records, items) == sort_records(
        brute_force_contamination(records, items)
    )


@pytest.mark.parametrize(
    "records, items",
    [([], [(1, "a")]), ([(1, "a")], [])],
    ids=["documents", "benchmark"],
)
def test_empty_input_has_no_matches(spark, records, items):
    assert report(spark, records, items) == list(
        brute_force_contamination(records, items)
    )


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result, sample_dir, sql.CONTAMINATION)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(result)
    )
