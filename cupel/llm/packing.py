"""Pack documents into training sequences with the Harmonic bin-packing algorithm (Lee and Lee, 1985).

A piece longer than ``1 / (k + 1)`` of the capacity and at most ``1 / k`` belongs to size class ``k``, and a sequence
of that class holds exactly ``k`` pieces. Each worker therefore needs only one open sequence per class and no
coordination with other workers: packing is a single pass over the texts, with no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.llm.tasks import WIDE_SLICE_BYTES, Batches, map_batches
from cupel.llm.texts import to_byte_buffer
from cupel.llm.vocabularies import ID_BYTES, load_vocabulary

_PACKED_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("ids", pa.binary()),
        ("pieces", pa.list_(_PACKED_PIECE_TYPE)),
    ]
)
_SEQUENCES_PER_BATCH = 1_000


class Piece(NamedTuple):
    """A slice of ``length`` token ids, beginning at ``start``, from a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs documents into sequences of at most ``capacity`` tokens, appending ``end_id`` to each document.

    A piece of size class ``k`` occupies a slot of ``capacity // k`` tokens. If the slot's padding would exceed
    ``max_padding`` times the document's token count, the piece is split to exactly fill a slot of the next class, and
    the remainder is reclassified. With ``max_padding=1``, only documents longer than a sequence are split. The last
    of the ``classes`` holds all shorter pieces and is packed using next-fit.
    """

    tokenizer_file: str
    end_id: int
    capacity: int = 2_048
    max_padding: float = 0.05
    classes: int = 32

    def pack(self, documents: DataFrame) -> DataFrame:
        """Pack documents (``doc_id``, ``text``) into one row per sequence: ``sequence_id``, ``ids`` and ``pieces``.

        Token ids are encoded as little-endian uint32, without padding. Each piece records its ``doc_id``, its
        ``start`` and ``length`` within that document's ``doc_tokens``, and its ``offset`` in the sequence. Sequence
        ids are unique but not consecutive.

        A null or empty text produces only ``end_id``. All rows are packed, including duplicates and rows with a null
        id; other columns are ignored. Each partition is sorted first so that task retries are deterministic.
        """
        texts = documents.select(
            col("doc_id").cast("long"), "text"
        ).sortWithinPartitions("doc_id", "text")
        return map_batches(
            texts,
            self._pack_partition,
            from_arrow_schema(_SEQUENCE_SCHEMA).toDDL(),
            "text",
            WIDE_SLICE_BYTES,
        )

    def cut(self, doc_id: int | None, ids: bytes) -> Iterator[Piece]:
        """Split a document's encoded token ids into pieces that fit their size classes."""
        start, doc_tokens = 0, len(ids) // ID_BYTES
        while start < doc_tokens:
            length = min(doc_tokens - start, self.capacity)
            size_class = self.capacity // length
            if (
                size_class < self.classes
                and self.capacity // size_class - length > self.max_padding * doc_tokens
            ):
                length = self.capacity // (size_class + 1)
            yield Piece(
                doc_id,
                start,
                length,
                doc_tokens,
                ids[start * ID_BYTES : (start + length) * ID_BYTES],
            )
            start += length

    def fill(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Group pieces into sequences, then merge any remaining open sequences using first-fit decreasing."""
        open_sequences: dict[int, list[Piece]] = {}
        last_class_tokens = 0
        for piece in pieces:
            size_class = min(self.capacity // piece.length, self.classes)
            if size_class == self.classes:
                last_class_tokens += piece.length
                if last_class_tokens > self.capacity:
                    last_class_tokens = piece.length
                    yield open_sequences.pop(size_class)
            open_sequences.setdefault(size_class, []).append(piece)
            if len(open_sequences[size_class]) == size_class < self.classes:
                yield open_sequences.pop(size_class)

        merged: list[list[Piece]] = []
        for sequence in sorted(
            open_sequences.values(), key=_count_tokens, reverse=True
        ):
            if target := next(
                (
                    other
                    for other in merged
                    if _count_tokens(other + sequence) <= self.capacity
                ),
                None,
            ):
                target.extend(sequence)
            else:
                merged.append(sequence)
        yield from merged

    def _pack_partition(self, batches: Batches) -> Batches:
        pieces = (piece for batch in batches for piece in self._pieces(batch))
        indexed_sequences = enumerate(
            self.fill(pieces), TaskContext.get().partitionId() << 32
        )
        for chunk in batched(indexed_sequences, _SEQUENCES_PER_BATCH):
            sequence_ids, sequences = zip(*chunk)
            ids = [b"".join(piece.ids for piece in sequence) for sequence in sequences]
            yield pa.record_batch(
                [
                    sequence_ids,
                    ids,
                    [list(_pieces_with_offsets(sequence)) for sequence in sequences],
                ],
                _SEQUENCE_SCHEMA,
            )

    def _pieces(self, batch: pa.RecordBatch) -> Iterator[Piece]:
        vocabulary = load_vocabulary(self.tokenizer_file)
        pre_tokens = vocabulary.pre_tokens(batch["text"])
        ids, offsets = to_byte_buffer(
            vocabulary.packed_ids(pre_tokens.distinct).take(pre_tokens.codes)
        )
        end_token = self.end_id.to_bytes(ID_BYTES, "little")
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets[pre_tokens.bounds].tolist())
        ):
            yield from self.cut(doc_id, ids[start:end].tobytes() + end_token)


def _count_tokens(sequence: list[Piece]) -> int:
    return sum(piece.length for piece in sequence)


def _pieces_with_offsets(sequence: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in sequence:
        yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset
        offset += piece.length
