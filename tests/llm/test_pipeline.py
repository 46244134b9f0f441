import numpy as np
import pytest

import corpus_pipeline
from cupel.sources.scratch import materialize
from tests.llm.support import documents, edge_case_documents, generate_text
from tests.llm.test_languages import SYLLABLES
from tests.llm.test_near_duplicates import apply_random_edits
from tests.llm.test_quality import junk
from tests.llm.test_token_counts import library
from tests.support import frame, rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def write_tables(spark, data_dir, records, labels, items):
    documents(spark, records, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    frame(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    frame(spark, "item_id long, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    clean = [
        (n, generate_text(n, 30 + 2 * (n - 100), SYLLABLES[lang]), lang)
        for n, lang in enumerate(["kk", "zz"] * 40, 100)
    ]
    low_quality = [(n, junk(n), "kk") for n in range(200, 260) if n % 3 < 2]
    duplicates = [
        (300, clean[70][1], None),
        (301, apply_random_edits(clean[70][1], 0, 2), "kk"),
    ]
    benchmark_text = generate_text("item", 20)
    other_rejects = [
        (400, f"{generate_text('quoting', 100)} {benchmark_text}", "kk"),
        (401, "梦里花落知多少", None),
    ]
    edge_cases = [
        (doc_id, text, None)
        for doc_id, text in edge_case_documents()
        if doc_id not in (4, 5)
    ]
    labels = [(n, 1) for n, *_ in clean] + [(n, 0) for n, *_ in low_quality]
    docs_df = input_df = write_tables(
        spark,
        tmp_path,
        clean + low_quality + duplicates + other_rejects + edge_cases,
        labels,
        [(1, benchmark_text)],
    )

    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert (
            filtered_df.schema == input_df.schema
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        dropped_ids_by_stage[name], docs_df = [
            doc_id for (doc_id,) in rows(docs_df.exceptAll(filtered_df), "doc_id")
        ], filtered_df
    assert dropped_ids_by_stage == {
        "language": [None, 1, 2, 3, 401],
        "quality": [n for n, *_ in low_quality],
        "near_duplicates": [7, 300, 301],
        "decontamination": [400],
    }

    pieces = rows(corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)), "ids")
    expected = [
        token_id
        for (text,) in rows(docs_df, "text")
        for token_id in (*library("byte_bpe_50k.json")(text), 1)
    ]
    assert np.sort(
        np.frombuffer(b"".join(ids for (ids,) in pieces), "<u4")
    ).tolist() == sorted(expected)


@pytest.mark.parametrize("records", [[], [(None, None, None)]], ids=["empty", "null"])
def test_empty_or_null_input_returns_no_rows(spark, tmp_path, records):
    write_tables(spark, tmp_path, records, [], [])
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
