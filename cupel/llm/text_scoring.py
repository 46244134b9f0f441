"""Score texts with a neural language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words plus an end-of-text token. The most frequent tokens have their own
symbols in a log-bilinear model. Every other token maps to the symbol of its suffix hash bucket, whose probability is
divided among that bucket's tokens by count, with add-one smoothing. An unseen word has count 0, so is the least likely.

All counts are exact. Tasks receive the counts of a bounded number of common tokens, and Spark joins in the rest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from cupel.llm.log_bilinear import SYMBOLS, LogBilinear
from cupel.llm.tasks import WIDE_SLICE_BYTES, Batches, map_batches, sum_over_partitions
from cupel.llm.texts import (
    Words,
    lengths_to_offsets,
    to_byte_buffer,
    segment_sums,
    split_words,
)
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import materialize

_SUFFIX_HASH_BITS = 10
_SUFFIX_BUCKETS = 1 << _SUFFIX_HASH_BITS
_SUFFIX_BYTES = 3
_TOKEN_SYMBOLS = SYMBOLS - _SUFFIX_BUCKETS

_MAX_COMMON_BYTES = 64

_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


@dataclass(frozen=True)
class Lexicon:
    """The ``common`` tokens and their ``counts``, most frequent first, plus token and type counts per symbol."""

    common: pa.Array
    counts: np.ndarray
    tokens: np.ndarray
    types: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, max_common: int) -> "Lexicon":
        """Build a lexicon from a DataFrame of ``token``, ``ending`` (suffix bucket) and ``count``."""
        short_tokens = counts.filter(length("token") <= _MAX_COMMON_BYTES)
        histogram = (
            short_tokens.groupBy("count")
            .agg(count("*").alias("types"))
            .orderBy(desc("count"))
            .take(max_common)
        )
        cutoff = int(
            np.searchsorted(
                np.cumsum([row["types"] for row in histogram]), max_common, "right"
            )
        )
        is_common = (
            col("count") >= histogram[cutoff - 1]["count"] if cutoff else lit(False)
        )
        common = (
            short_tokens.filter(is_common)
            .toArrow()
            .sort_by([("count", "descending"), ("token", "ascending")])
        )

        tokens, types = np.zeros((2, SYMBOLS), np.int64)
        for bucket, total, distinct in (
            counts.groupBy("ending").agg(F.sum("count"), count("*")).collect()
        ):
            tokens[bucket], types[bucket] = total, distinct
        top_tokens = common.slice(0, _TOKEN_SYMBOLS)
        for totals, top_counts in (
            (tokens, top_tokens["count"].to_numpy()),
            (types, 1),
        ):
            np.subtract.at(totals, top_tokens["ending"].to_numpy(), top_counts)
            totals[_SUFFIX_BUCKETS : _SUFFIX_BUCKETS + len(top_tokens)] = top_counts
        return cls(
            common["token"].combine_chunks().cast(pa.large_binary()),
            common["count"].to_numpy(),
            tokens,
            types,
        )

    @property
    def smoothed_tokens(self) -> np.ndarray:
        """Token counts per symbol with add-one smoothing, including one unseen word per suffix bucket."""
        return self.tokens + self.types + (np.arange(SYMBOLS) < _SUFFIX_BUCKETS)

    def ranks(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's index in ``common``, or -1 if absent."""
        return pc.index_in(tokens, self.common).fill_null(-1).to_numpy()

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        """Map each token to its own symbol, falling back to its suffix bucket."""
        ranks = (
            pc.index_in(tokens, self.common[:_TOKEN_SYMBOLS]).fill_null(-1).to_numpy()
        )
        return np.where(ranks >= 0, _SUFFIX_BUCKETS + ranks, _hash_suffixes(tokens))


@dataclass(frozen=True)
class TextScorer:
    """A trained ``network``, with the ``counts`` of all training tokens and the ``lexicon`` built from them."""

    network: LogBilinear
    lexicon: Lexicon
    counts: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        phases: int = 3,
        max_common: int = 250_000,
        seed: int = 0,
    ) -> "TextScorer":
        """Train on every token in the ``text`` column. Null texts are treated as empty, and rows are not deduplicated.

        Texts are hash-partitioned across ``phases``. In each phase, every task trains a replica of the network on its
        partition, and the replicas are averaged, weighted by token count. The result therefore depends slightly on
        the partitioning. At most ``max_common`` tokens, each up to 64 bytes, are sent to the tasks.
        """
        texts = documents.select("text")
        partials = map_batches(
            texts,
            _count_tokens,
            "token binary, ending int, count long",
            "text",
            WIDE_SLICE_BYTES,
        )
        counts = materialize(
            partials.groupBy("token", "ending").agg(F.sum("count").alias("count"))
        )
        lexicon = Lexicon.of(counts, max_common)

        # Unused symbols keep a near-zero probability.
        network = LogBilinear.untrained(lexicon.smoothed_tokens + 1e-12, seed)
        for phase in range(phases):
            phase_texts = texts.filter(pmod(xxhash64("text"), lit(phases)) == phase)
            train = partial(_train_weighted_parameters, network, lexicon, [seed, phase])
            sums = sum_over_partitions(
                phase_texts, train, (network.parameters.size + 1,), "text"
            )
            if sums[-1]:
                averaged = (
                    (sums[:-1] / sums[-1])
                    .astype(np.float32)
                    .reshape(network.parameters.shape)
                )
                network = replace(network, parameters=averaged)
        return cls(network, lexicon, counts)

    @property
    def train_tokens(self) -> int:
        return int(self.lexicon.tokens.sum())

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full text of each document (``doc_id``, ``text``), returning one row per input row.

        ``score`` is the model's log10 probability, and ``base_score`` is that of a unigram baseline with add-one
        smoothing. ``n_known`` counts how many of the ``n_tokens`` were seen in training. A null or empty text has only
        the end-of-text token. IDs may be null or duplicated, and other columns are ignored.
        """
        texts = documents.select(col("doc_id").cast("long"), "text")
        schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<binary>"
        provisional = map_batches(
            texts,
            partial(_compute_provisional_scores, self.network, self.lexicon),
            schema,
            "text",
        )
        provisional = materialize(
            provisional.withColumn("row", monotonically_increasing_id())
        )

        # The join key can be skewed: a token too long to be common, or rare in training, may be in most of these texts.
        known = lookup_join(
            provisional.select("row", explode("rare").alias("token")),
            self.counts,
            "token",
            "inner",
        )
        delta = log10(col("count") + 1)
        corrections = known.select(
            "row",
            lit(1).alias("n_known"),
            delta.alias("base_score"),
            delta.alias("score"),
        )
        combined = provisional.drop("rare").unionByName(
            corrections, allowMissingColumns=True
        )
        sums = [F.sum(name).alias(name) for name in _SCORE_COLUMNS]
        return (
            combined.groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), *sums)
            .drop("row")
        )


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into words and append the end-of-text token, represented by the empty string."""
    words = split_words(texts)
    vocabulary = pa.concat_arrays([words.distinct, pa.array([b""], pa.large_binary())])
    codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    return Words(vocabulary, codes, words.bounds + np.arange(len(words.bounds)))


def _hash_suffixes(tokens: pa.Array) -> np.ndarray:
    """Hash each token's trailing bytes to a suffix bucket."""
    data, offsets = to_byte_buffer(tokens)
    data = np.append(data, np.uint8(0))
    hashes = np.zeros(len(tokens), np.uint32)
    for i in range(1, _SUFFIX_BYTES + 1):
        hashes = (
            hashes + data[np.where(np.diff(offsets) >= i, offsets[1:] - i, -1)]
        ) * np.uint32(0x9E3779B1)
    return (hashes >> (32 - _SUFFIX_HASH_BITS)).astype(np.int32)


def _count_tokens(batches: Batches) -> Batches:
    for batch in batches:
        tokens = _tokenize(batch["text"])
        columns = [
            tokens.distinct.cast(pa.binary()),
            _hash_suffixes(tokens.distinct),
            tokens.counts,
        ]
        yield pa.record_batch(columns, ["token", "ending", "count"])


def _train_weighted_parameters(
    network: LogBilinear, lexicon: Lexicon, seed: list[int], batches: Batches
) -> Iterator[np.ndarray]:
    tokenized = (_tokenize(batch["text"]) for batch in batches)
    encoded = (
        (lexicon.symbols(tokens.distinct)[tokens.codes], tokens.bounds)
        for tokens in tokenized
    )
    trained, num_tokens = network.trained_on(
        encoded, [*seed, TaskContext.get().partitionId()]
    )
    yield np.append(trained.parameters.ravel(), 1.0) * num_tokens


def _compute_provisional_scores(
    network: LogBilinear, lexicon: Lexicon, batches: Batches
) -> Batches:
    """Score texts, treating ``rare`` tokens as unseen because their counts are not available to the task."""
    log_total = math.log10(lexicon.tokens.sum() + lexicon.types.sum() + 1)
    common_counts = np.append(lexicon.counts, 0)
    for batch in batches:
        tokens = _tokenize(batch["text"])
        symbols = lexicon.symbols(tokens.distinct)
        counts = common_counts[lexicon.ranks(tokens.distinct)]
        symbol_log_probs = network.log_probabilities(
            symbols[tokens.codes], tokens.bounds
        ) / math.log(10)
        emission_log_probs = np.log10((counts + 1) / lexicon.smoothed_tokens[symbols])
        rare = tokens.distinct.cast(pa.binary()).take(
            tokens.codes[counts[tokens.codes] == 0]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.lengths,
                "n_known": tokens.total(counts > 0),
                "base_score": tokens.total(np.log10(counts + 1) - log_total),
                "score": segment_sums(symbol_log_probs, tokens.bounds)
                + tokens.total(emission_log_probs),
                "rare": pa.ListArray.from_arrays(
                    lengths_to_offsets(tokens.total(counts == 0)).astype(np.int32), rare
                ),
            }
        )
