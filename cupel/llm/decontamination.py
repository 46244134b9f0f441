"""Detect and drop benchmark-contaminated documents by n-gram overlap."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from cupel.llm.positional_index import (
    PositionalIndex,
    document_key,
    word_count,
    tokenize_words,
)
from cupel.sources.scratch import materialize


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents (``doc_id``, ``text``) for overlap with ``benchmark`` items (``item_id``, ``text``).

    Each item is split into n-grams of ``window_words`` words; a shorter item is a single n-gram. A document word is
    a hit if it is covered by a matching n-gram. A document is contaminated if it has at least one hit and hits make
    up at least ``min_share`` of its words.

    Null and empty texts have no words, and long texts are never truncated. Each row is evaluated on its own text,
    even with duplicate or null ids. An item with a null id still produces hits but is omitted from ``item_ids``.
    """

    benchmark: DataFrame
    window_words: int = 13
    min_share: float = 0.05

    def report(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` for each input row.

        Spans are maximal runs of matched words, from ``start`` to ``end`` (exclusive). Other columns are ignored.
        """
        doc_stats = documents.select(
            "doc_id",
            document_key().alias("doc_key"),
            word_count(col("text")).alias("n_words"),
        )
        hits = self._hits(documents)
        joined = doc_stats.join(
            hits,
            _hit_join_condition(hits, doc_stats["doc_id"], doc_stats["doc_key"]),
            "left",
        )
        return joined.select(
            "doc_id",
            "n_words",
            zeroifnull("n_hit").alias("n_hit"),
            *[coalesce(name, array()).alias(name) for name in ("spans", "item_ids")],
            coalesce("contaminated", lit(False)).alias("contaminated"),
        )

    def drop_contaminated(self, documents: DataFrame) -> DataFrame:
        """Filter out contaminated documents, preserving all columns."""
        hits = materialize(
            self._hits(documents).filter("contaminated").select("hit_id", "hit_key")
        )
        return documents.join(
            hits,
            _hit_join_condition(hits, documents["doc_id"], document_key()),
            "left_anti",
        )

    def windows(self) -> DataFrame:
        """Return each distinct benchmark n-gram as ``phrase``, with the ids of the items containing it as ``label``."""
        items = self.benchmark.select(
            "item_id", tokenize_words(col("text")).alias("words")
        )
        starts = sequence(
            lit(1), greatest(size("words") - self.window_words + 1, lit(1))
        )
        phrases = explode(
            transform(starts, lambda start: F.slice("words", start, self.window_words))
        )
        ngrams = items.select("item_id", phrases.alias("phrase"))
        return ngrams.groupBy("phrase").agg(
            sort_array(collect_set("item_id")).alias("label")
        )

    def _hits(self, documents: DataFrame) -> DataFrame:
        ngrams = materialize(self.windows())
        matches = PositionalIndex.build(documents, ngrams).search(ngrams)
        occurrence = struct("start", (col("start") + col("length")).alias("end"))
        doc_matches = matches.groupBy(
            col("doc_id").alias("hit_id"), col("doc_key").alias("hit_key"), "n_words"
        ).agg(
            collect_set(occurrence).alias("occurrences"),
            sort_array(array_distinct(flatten(collect_set("label")))).alias("item_ids"),
        )
        hit_positions = transform(
            "occurrences", lambda span: sequence(span["start"], span["end"] - 1)
        )
        doc_matches = doc_matches.withColumn(
            "hit", sort_array(array_distinct(flatten(hit_positions)))
        )

        next_positions = transform("hit", lambda position: position + 1)
        spans = arrays_zip(
            array_except("hit", next_positions).alias("start"),
            array_except(next_positions, "hit").alias("end"),
        )
        n_hit = size("hit").cast("long")
        threshold = Fraction(str(self.min_share))
        contaminated = (
            n_hit * threshold.denominator >= col("n_words") * threshold.numerator
        )
        result_columns = [
            n_hit.alias("n_hit"),
            spans.alias("spans"),
            contaminated.alias("contaminated"),
        ]
        return doc_matches.select("hit_id", "hit_key", "item_ids", *result_columns)


def _hit_join_condition(hits: DataFrame, doc_id: Column, doc_key: Column) -> Column:
    return (hits["hit_key"] == doc_key) & hits["hit_id"].eqNullSafe(doc_id)
