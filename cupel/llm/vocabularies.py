"""Tokenizer loading, and pre-tokenization that splits text without changing its tokens."""

import json
import os
from abc import ABC, abstractmethod
from functools import cache, cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cupel.llm.texts import Words, to_binary_array, lengths_to_offsets, to_byte_buffer

ID_BYTES = 4

_SPACE = ord(" ")

# Lead bytes of the UTF-8 sequences that can encode non-ASCII whitespace.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# SentencePiece represents a space with this character.
_SPACE_MARKER = "▁"

# Per-worker memory budget for the cache of encoded pre-tokens and their token IDs.
_REMEMBERED_BYTES = 24 << 20

_PRE_TOKENS_PER_CALL = 256


class Vocabulary(ABC):
    """A tokenizer that splits text into pre-tokens: substrings that encode the same in isolation as in context."""

    def __init__(self) -> None:
        self._merged = self._merged_ids = pa.array([], pa.large_binary())

    @abstractmethod
    def strings(self) -> list[str]:
        """Return the text of every vocabulary entry."""

    @abstractmethod
    def merge(self, pre_tokens: list[str]) -> pa.Array:
        """Encode each pre-token with the underlying library and pack its IDs as unsigned 32-bit integers."""

    @abstractmethod
    def _cuts(self, buffer: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: bytes that can never share a token with the preceding byte."""

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Split texts into pre-tokens. Null or empty text yields none."""
        buffer, offsets = to_byte_buffer(texts)
        is_start = np.append(self._cuts(buffer), True)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return Words.of(to_binary_array(buffer, starts), starts.searchsorted(offsets))

    def packed_ids(self, pre_tokens: pa.Array) -> pa.Array:
        """Return packed token IDs for an array of distinct pre-tokens, passing only cache misses to ``merge``."""
        if self._merged.nbytes + self._merged_ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent pre-tokens tend to be seen first.
            half = len(self._merged) // 2
            self._merged, self._merged_ids = (
                self._merged[:half],
                self._merged_ids[:half],
            )
        input_indices = pc.index_in(self._merged, pre_tokens)
        cache_indices = np.full(len(pre_tokens), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        uncached = pre_tokens.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._merged) + np.arange(len(uncached))
        new_ids = self.merge(
            [
                item.decode(errors="replace")
                for item in uncached.to_numpy(zero_copy_only=False)
            ]
        )
        self._merged_ids = pa.concat_arrays([self._merged_ids, new_ids])
        self._merged = pa.concat_arrays([self._merged, uncached])
        return self._merged_ids.take(cache_indices)


class JsonVocabulary(Vocabulary):
    """A vocabulary loaded from a Hugging Face ``tokenizers`` JSON file.

    The byte-level split pattern always starts a new match at a space followed by a non-whitespace character.
    With any other configuration, each text is a single pre-token, which is slower but still exact.
    """

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._cuts_at_spaces = (
            config["normalizer"] is None
            and pre_tokenizer.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            and not any(
                " " in item["content"] or item["lstrip"] or item["rstrip"]
                for item in config["added_tokens"]
            )
        )

    def strings(self) -> list[str]:
        return [
            self._tokenizer.decode([token_id], False)
            for token_id in range(self._tokenizer.get_vocab_size())
        ]

    def merge(self, pre_tokens: list[str]) -> pa.Array:
        if not (self._cuts_at_spaces and pre_tokens):
            return _pack_ids([self._encode(pre_token) for pre_token in pre_tokens])
        # Per-call overhead exceeds the merge cost, so concatenate pre-tokens wherever they would be split again.
        buffer, offsets = to_byte_buffer(pa.array(pre_tokens, pa.large_string()))
        group_starts = np.flatnonzero(
            ~self._cuts(buffer)[offsets[:-1]] | (np.diff(offsets) == 1)
        )
        groups = np.split(np.array(pre_tokens, object), group_starts)
        chunks = (
            "".join(batch)
            for group in groups
            for batch in batched(group, _PRE_TOKENS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._encode, chunks)), "<u4")
        return to_binary_array(
            ids, lengths_to_offsets(self._entry_bytes[ids]).searchsorted(offsets)
        )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def _entry_bytes(self) -> np.ndarray:
        sizes = np.array(
            [
                len(self._tokenizer.id_to_token(n))
                for n in range(self._tokenizer.get_vocab_size())
            ]
        )
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return sizes

    def _cuts(self, buffer: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(buffer), bool)
        if self._cuts_at_spaces:
            is_boundary[:-1] = (buffer[:-1] == _SPACE) & (buffer[1:] > _SPACE)
            for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
                is_boundary[:-1] &= buffer[1:] != lead_byte
        return is_boundary


class SentencePieceVocabulary(Vocabulary):
    """A vocabulary loaded from a SentencePiece model.

    If normalization only prepends a space and no entry has a space after a non-space character, the start of a run
    of spaces is always a token boundary. Otherwise each text is a single pre-token.
    """

    def __init__(self, path: str):
        super().__init__()
        self._processor = SentencePieceProcessor(model_file=path)
        probe = "Ａﬁ  A\t\n"
        self._cuts_at_spaces = self._processor.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARKER
        ) and not any(" " in entry.lstrip(" ") for entry in self.strings())

    def strings(self) -> list[str]:
        pieces = map(
            self._processor.id_to_piece, range(self._processor.get_piece_size())
        )
        return [piece.replace(_SPACE_MARKER, " ") for piece in pieces]

    def merge(self, pre_tokens: list[str]) -> pa.Array:
        if not self._cuts_at_spaces:
            return _pack_ids(
                [self._processor.encode(pre_token) for pre_token in pre_tokens]
            )
        # SentencePiece adds the leading space back unless the input is empty.
        space_ids = [self._processor.piece_to_id(_SPACE_MARKER)]
        return _pack_ids(
            [
                self._processor.encode(pre_token.removeprefix(" ")) or space_ids
                for pre_token in pre_tokens
            ]
        )

    def pre_tokens(self, texts: pa.Array) -> Words:
        if self._cuts_at_spaces:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return super().pre_tokens(texts)

    def _cuts(self, buffer: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(buffer), bool)
        if self._cuts_at_spaces:
            is_boundary[1:] = (
                (buffer[1:] == _SPACE)
                & (buffer[:-1] != _SPACE)
                & (buffer[:-1] != _SPACE_MARKER.encode()[-1])
            )
        return is_boundary


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a ``.json`` or ``.model`` file, once per process. The file must exist on every node."""
    if path.endswith(".json"):
        return JsonVocabulary(path)
    if path.endswith(".model"):
        return SentencePieceVocabulary(path)
    raise ValueError(
        f"Expected a tokenizer file that ends in .json or .model, not {path}"
    )


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _pack_ids(id_lists: list[list[int]]) -> pa.Array:
    return to_binary_array(
        np.fromiter(chain.from_iterable(id_lists), "<u4"),
        lengths_to_offsets([len(ids) for ids in id_lists]),
    )
