import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import queries
from cupel.llm.packing import HarmonicPacker
from cupel.llm.vocabularies import tokenizer_path
from cupel.sources.datasets import read_table
from tests.llm.support import documents, edge_case_documents
from tests.llm.test_token_counts import library
from tests.support import physical_plan, rows

TOKENIZER_FILE = "byte_bpe_50k.json"


def packed_lengths(lengths, **options):
    packer = HarmonicPacker("", end_id=1, **options)
    pieces = (
        piece
        for doc_id, length in enumerate(lengths)
        for piece in packer.cut(doc_id, bytes(4 * length))
    )
    return [[piece.length for piece in sequence] for sequence in packer.fill(pieces)]


def test_size_class_k_packs_k_pieces_and_last_class_packs_as_many_as_fit():
    lengths = [5, 7, 4, 6, 3, 4, 3, 3, 2, 4, 2, 5]
    packed = packed_lengths(lengths, capacity=12, max_padding=1, classes=4)
    assert packed == [[7], [5, 6], [4, 4, 4], [3, 3, 3, 2], [5, 2]]


def test_piece_exceeding_max_padding_is_split_to_fit_next_size_class():
    def get_piece_lengths(num_tokens, **options):
        return [
            piece.length
            for piece in HarmonicPacker("", 1, **options).cut(0, bytes(4 * num_tokens))
        ]

    assert get_piece_lengths(2_000) == [2_000]
    assert get_piece_lengths(1_400) == [1_024, 376]
    assert get_piece_lengths(4_096) == [2_048, 2_048]
    assert get_piece_lengths(2_048 + 1_025, max_padding=1) == [2_048, 1_025]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 300), max_size=80),
    st.integers(1, 100),
    st.integers(1, 40),
    st.floats(0, 1),
)
def test_packing_respects_capacity_and_preserves_token_count(
    lengths, capacity, classes, max_padding
):
    packed = packed_lengths(
        lengths, capacity=capacity, classes=classes, max_padding=max_padding
    )
    assert all(0 < sum(sequence) <= capacity for sequence in packed)
    assert sum(map(sum, packed)) == sum(lengths)


@pytest.mark.parametrize("records", [edge_case_documents(), []], ids=["odd", "empty"])
def test_packs_every_token_of_edge_case_documents_exactly_once(spark, records):
    token_counts = Counter()
    for _, packed, pieces in rows(
        HarmonicPacker(tokenizer_path(TOKENIZER_FILE), end_id=1).pack(
            documents(spark, records)
        )
    ):
        token_ids = np.frombuffer(packed, "<u4").tolist()
        assert len(token_ids) == sum(piece["length"] for piece in pieces) <= 2_048
        for piece in pieces:
            indexed_tokens = enumerate(
                token_ids[piece["offset"] : piece["offset"] + piece["length"]],
                piece["start"],
            )
            token_counts.update(
                (piece["doc_id"], *indexed_token) for indexed_token in indexed_tokens
            )
    encoded = [
        (doc_id, [*library(TOKENIZER_FILE)(text or ""), 1]) for doc_id, text in records
    ]
    assert token_counts == Counter(
        (doc_id, *indexed_token)
        for doc_id, token_ids in encoded
        for indexed_token in enumerate(token_ids)
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    packer = HarmonicPacker(tokenizer_path(TOKENIZER_FILE), end_id=1, capacity=64)
    records = edge_case_documents()[:-1]
    forward_result, reversed_result = (
        rows(packer.pack(documents(spark, input_records, partitions=1)))
        for input_records in (records, records[::-1])
    )
    assert forward_result == reversed_result


def test_query_produces_contiguous_pieces_with_low_padding_and_no_shuffle(
    spark, sample_dir
):
    result = queries.packed_pieces(spark, sample_dir)
    texts = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    token_ids_by_doc = {
        doc_id: np.array([*library(TOKENIZER_FILE)(text), 1], "<u4")
        for doc_id, text in texts
    }
    pieces = rows(result)
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert (start, doc_tokens) == (
            doc_lengths[doc_id],
            len(token_ids_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(token_ids_by_doc[doc_id][start : start + length])
        doc_lengths[doc_id] += length
    for _, _, length, _, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[-1]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) <= 2_048
        and np.mean(list(sequence_lengths.values())) > 0.97 * 2_048
    )
    assert "Exchange" not in physical_plan(result)
