"""Exact token counts that run the tokenizer's merges only where they are needed.

Most words in a text are single vocabulary entries. The merge rules do not necessarily produce every entry, so each
entry is encoded once up front to verify it. Pre-tokens that match a verified entry count as one token, and only the
rest are encoded.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from cupel.llm.tasks import WIDE_SLICE_BYTES, map_column
from cupel.llm.vocabularies import ID_BYTES, Vocabulary, load_vocabulary


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Return the token count of each text, excluding BOS and EOS tokens. Null or empty text counts as 0.

    Each count depends only on the row's text and needs no shuffle, so duplicate rows and other columns have no effect.
    """
    single_tokens = whole_tokens(tokenizer_file)

    def count_batch(texts: pa.Array) -> pa.Array:
        return count_tokens(texts, load_vocabulary(tokenizer_file), single_tokens)

    return map_column(text, count_batch, "long", WIDE_SLICE_BYTES)


@cache
def whole_tokens(tokenizer_file: str) -> pa.Array:
    """Return the vocabulary strings, as UTF-8, that encode to exactly one token in isolation."""
    vocabulary = load_vocabulary(tokenizer_file)
    entries = vocabulary.strings()
    return pa.array(entries, pa.large_binary()).filter(
        _count_packed_ids(vocabulary.merge(entries)) == 1
    )


def count_tokens(
    texts: pa.Array, vocabulary: Vocabulary, single_tokens: pa.Array
) -> pa.Array:
    """Count the tokens in each text. Pre-tokens in ``single_tokens`` count as one without being encoded."""
    pre_tokens = vocabulary.pre_tokens(texts)
    needs_encoding = ~pc.is_in(pre_tokens.distinct, single_tokens).to_numpy(
        zero_copy_only=False
    )
    token_counts = np.ones(len(needs_encoding), np.int64)
    token_counts[needs_encoding] = _count_packed_ids(
        vocabulary.packed_ids(pre_tokens.distinct.filter(needs_encoding))
    )
    return pa.array(pre_tokens.total(token_counts))


def _count_packed_ids(packed_ids: pa.Array) -> np.ndarray:
    return pc.binary_length(packed_ids).to_numpy() // ID_BYTES
