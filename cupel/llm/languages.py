"""Compression-based language identification: pick the language whose dictionary compresses a text best.

Each language has a Zstandard raw-content dictionary of its most frequent words. A text is compressed with every
dictionary, and the prediction is rejected if its margin over the runner-up is too small.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    create_map,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from cupel.llm.tasks import WIDE_SLICE_BYTES, Batches, map_batches, map_column
from cupel.llm.texts import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    segment_sums,
    split_words,
)

UNDETERMINED = "und"

MAX_LANGUAGES = 500
DICTIONARY_BYTES = 128 << 10

# Rank words within hash shards of each language, so that no single task has to rank an entire language.
_SHARDS = 32
_WORDS_PER_SHARD = 600
_MAX_ENTRY_BYTES = 256

# Compress texts in passages of this size; otherwise a long text would soon act as its own dictionary.
_PASSAGE_BYTES = 1_024

# Zstandard stores very short inputs uncompressed, regardless of the dictionary. Padding forces it to encode them.
_PADDING = bytes(64)

_SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [code if code > 127 or chr(code).isalpha() else _SPACE for code in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one compression dictionary per language, ordered by descending document count."""

    languages: tuple[str, ...]
    dictionaries: tuple[bytes, ...]

    @classmethod
    def fit(
        cls, examples: DataFrame, sample_documents: int = 20_000
    ) -> "LanguageIdentifier":
        """Build the dictionaries from rows with a non-null ``text`` and ``lang``.

        Full texts are sampled by hash, up to approximately ``sample_documents`` per language.
        """
        labelled = examples.select("text", "lang").filter(col("lang").isNotNull())
        lang_counts = (
            labelled.groupBy("lang")
            .count()
            .orderBy(desc("count"), "lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages")
        count_by_lang = create_map(
            *[lit(value) for row in lang_counts for value in row]
        ).cast("map<string, long>")
        sample = labelled.filter(
            pmod(xxhash64("text"), count_by_lang[col("lang")]) < sample_documents
        )
        sample = sample.withColumn("text", make_valid_utf8("text"))

        partial_counts = map_batches(
            sample,
            _count_words,
            "lang string, word binary, count long",
            "text",
            WIDE_SLICE_BYTES,
        )
        counts = partial_counts.groupBy("lang", "word").agg(
            F.sum("count").alias("count")
        )
        window = Window.partitionBy(
            "lang", pmod(xxhash64("word"), lit(_SHARDS))
        ).orderBy(desc("count"), "word")
        top_words = counts.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= _WORDS_PER_SHARD
        )
        # Put the most frequent words last, since references to the end of a dictionary are the cheapest to encode.
        words = sort_array(collect_list(struct("count", "word")))["word"].cast(
            "array<string>"
        )
        content = substring(
            array_join(words, " ").cast("binary"), -DICTIONARY_BYTES, DICTIONARY_BYTES
        )
        dictionaries = dict(top_words.groupBy("lang").agg(content).collect())
        languages = tuple(
            language for language, _ in lang_counts if language in dictionaries
        )
        return cls(
            languages, tuple(b" %b " % dictionaries[language] for language in languages)
        )

    def identify(self, text: Column, min_margin: float = 0.01) -> Column:
        """Classify each full text and return a struct of ``lang``, ``margin`` and ``accepted``.

        The margin (0 to 1) is the relative size reduction of the best result over the runner-up, which may be the
        no-dictionary baseline. A prediction is accepted if its margin is at least ``min_margin``. Ties go to the more
        common language. If the text is null or has no letters, or the model has no languages, the result is ``und``
        with margin 0 and is not accepted. Duplicate rows and other columns do not affect the result.
        """

        def classify(texts: pa.Array) -> pa.Array:
            sizes = self._compressed_sizes(texts)
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            lang_index = np.full(len(texts), len(self.languages))
            margin = np.zeros(len(texts))
            if self.languages:
                lang_index[has_letter] = sizes[has_letter, :-1].argmin(axis=1)
                margin[has_letter] = (
                    1
                    - sizes[has_letter, :-1].min(axis=1)
                    / np.sort(sizes[has_letter], axis=1)[:, 1]
                ).clip(0)
            accepted = (lang_index < len(self.languages)) & (margin >= min_margin)
            fields = [
                pa.array([*self.languages, UNDETERMINED]).take(lang_index),
                margin,
                accepted,
            ]
            return pa.StructArray.from_arrays(fields, ["lang", "margin", "accepted"])

        return map_column(
            make_valid_utf8(text),
            classify,
            "lang string, margin double, accepted boolean",
        )

    def _compressed_sizes(self, texts: pa.Array) -> np.ndarray:
        """Return each text's compressed size per dictionary, with the no-dictionary baseline in the last column."""
        content, offsets = to_byte_buffer(_normalize_text(texts))
        passages = [
            content[start : min(start + _PASSAGE_BYTES, text_end)].tobytes() + _PADDING
            for text_start, text_end in pairwise(offsets.tolist())
            for start in range(text_start, text_end, _PASSAGE_BYTES)
        ]
        passage_offsets = lengths_to_offsets(-(-np.diff(offsets) // _PASSAGE_BYTES))
        compressed = (
            map(_build_compressor(dictionary).compress, passages)
            for dictionary in (*self.dictionaries, b"")
        )
        return np.column_stack(
            [
                segment_sums(np.fromiter(map(len, frames), int), passage_offsets)
                for frames in compressed
            ]
        )


def _normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and collapse each run of non-letter ASCII characters into a single space."""
    content, offsets = to_byte_buffer(pc.utf8_lower(texts))
    content = _LETTER_OR_SPACE[content]
    keep_mask = np.ones(len(content) + 1, bool)
    keep_mask[1:-1] = (content[1:] != _SPACE) | (content[:-1] != _SPACE)
    keep_mask[offsets] = True
    return to_binary_array(
        content[keep_mask[:-1]],
        lengths_to_offsets(segment_sums(keep_mask[:-1], offsets)),
    ).view(pa.large_string())


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            words = split_words(
                _normalize_text(batch["text"].filter(pc.equal(batch["lang"], language)))
            )
            entries = pc.binary_slice(words.distinct, 0, _MAX_ENTRY_BYTES).cast(
                pa.binary()
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(entries)),
                    "word": entries,
                    "count": words.counts,
                }
            )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=3,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
