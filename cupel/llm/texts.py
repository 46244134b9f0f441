"""Tokenize an Arrow array of texts into words without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    @property
    def counts(self) -> np.ndarray:
        """The frequency of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one entry per distinct word, over the words of each text."""
        return segment_sums(word_values[self.codes], self.bounds)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, plus per-text offsets.

        A text with at least one but fewer than ``width`` words yields a single shingle.
        """
        vocabulary = self.distinct.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        # Zero padding between texts stops a short text's shingle from extending into the next text.
        padded = np.zeros(len(self.codes) + width * len(self.bounds), np.uint64)
        padded[np.arange(len(self.codes)) + width * self.owners] = word_hashes[
            self.codes
        ]
        hashes = np.zeros(len(padded) - width, np.uint64)
        for i in range(width):
            hashes = (hashes ^ padded[i : i + len(hashes)]) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)

        starts = self.bounds[:-1] + width * np.arange(len(self.lengths))
        counts = np.maximum(self.lengths - width + 1, self.lengths > 0)
        segments = [
            np.sort(hashes[start : start + count])
            for start, count in zip(starts.tolist(), counts.tolist())
        ]
        shingles = np.concatenate([hashes[:0], *segments])
        offsets = lengths_to_offsets(counts)
        is_first = run_start_mask(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace. Words are returned as bytes; a null text yields none."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return Words.of(
        tokens.filter(is_word),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null texts are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, filled.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``values`` in a zero-copy Arrow binary array, with one entry per pair of consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
