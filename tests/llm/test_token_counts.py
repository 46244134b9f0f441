from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cupel.llm import queries, vocabularies
from cupel.llm.texts import to_byte_buffer
from cupel.llm.token_counts import count_tokens, token_count, whole_tokens
from cupel.llm.vocabularies import (
    SentencePieceVocabulary,
    load_vocabulary,
    tokenizer_path,
)
from cupel.sources.datasets import read_table
from tests.llm.support import documents, edge_case_documents, generate_text
from tests.support import sort_records, physical_plan, rows

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\x85",
    "\xa0",
    " ",
    "　",
    "▁",
    "ā",
    "'s",
    "'",
    "the",
    "1",
    "<s>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3),
    max_size=12,
).map("".join)


@cache
def library(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY | st.none(), max_size=5))
def test_pre_token_ids_and_counts_match_reference_tokenizer(name, texts):
    vocabulary = load_vocabulary(tokenizer_path(name))
    text_array = pa.array(texts, pa.string())
    expected = [library(name)(text or "") for text in texts]
    pre_tokens = vocabulary.pre_tokens(text_array)
    ids = to_byte_buffer(
        vocabulary.packed_ids(pre_tokens.distinct).take(pre_tokens.codes)
    )[0].view("<u4")
    assert ids.tolist() == sum(expected, [])
    counts = count_tokens(text_array, vocabulary, whole_tokens(tokenizer_path(name)))
    assert counts.to_pylist() == list(map(len, expected))


def test_bpe_merge_skips_verified_single_tokens(monkeypatch):
    path = tokenizer_path(TOKENIZER_FILES[0])
    vocabulary = SentencePieceVocabulary(path)
    single_tokens = whole_tokens(path)
    merge_inputs = []
    original_merge = vocabulary.merge
    monkeypatch.setattr(
        vocabulary,
        "merge",
        lambda pre_tokens: merge_inputs.extend(pre_tokens)
        or original_merge(pre_tokens),
    )
    count_tokens(
        pa.array(["the house of kakilomu", "kakilomu <s>"]), vocabulary, single_tokens
    )
    assert merge_inputs == [" kakilomu", " <s>"]
    assert "<s>" in vocabulary.strings() and b"<s>" not in single_tokens.to_pylist()


def test_counts_are_correct_after_merge_cache_eviction(monkeypatch):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_BYTES", 500)
    path = tokenizer_path(TOKENIZER_FILES[0])
    vocabulary = SentencePieceVocabulary(path)
    for text in (generate_text(seed, 200) for seed in range(5)):
        assert count_tokens(pa.array([text]), vocabulary, whole_tokens(path))[
            0
        ].as_py() == len(library(TOKENIZER_FILES[0])(text))


@pytest.mark.parametrize("records", [edge_case_documents(), []], ids=["odd", "empty"])
def test_edge_case_token_counts_match_reference_tokenizer(spark, records):
    counts_df = documents(spark, records).select(
        "doc_id", token_count(col("text"), tokenizer_path(TOKENIZER_FILES[0]))
    )
    assert rows(counts_df) == sort_records(
        (doc_id, len(library(TOKENIZER_FILES[0])(text or "")))
        for doc_id, text in records
    )


def test_query_matches_reference_tokenizer_without_shuffle(spark, sample_dir):
    texts = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected_counts = [
        (doc_id, len(text.encode()), len(library(TOKENIZER_FILES[0])(text)))
        for doc_id, text in texts
    ]
    result_df = queries.document_token_counts(spark, sample_dir)
    assert rows(result_df) == [(*row, row[2] > 4_096) for row in expected_counts]
    assert "Exchange" not in physical_plan(result_df)


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match=".json or .model"):
        load_vocabulary("ranks.txt")
