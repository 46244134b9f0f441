"""A distributed positional inverted index with exact phrase and proximity search, using only Spark built-ins.

A posting records a term's position in a document. A phrase can only start where the postings of all its terms line
up after subtracting each term's offset in the phrase. The search intersects the posting lists of each phrase's
rarest terms, then verifies the few remaining candidate positions against the original texts.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

from cupel.operators.joins import lookup_join
from cupel.session import shuffle_partitions
from cupel.sources.scratch import materialize

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Separators are listed individually
# because Java's regex engine uses a lookup table for single characters but tests ranges sequentially.
_WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)

# Skip posting lists longer than this multiple of the shortest: the shuffle costs more than the pruning saves.
_MAX_LIST_RATIO = 1_000

# Salt each phrase to use one verification task per this many postings of its rarest term, which bound its matches.
_PLACES_PER_SALT = 25_000


def tokenize_words(text: Column) -> Column:
    """Split a text into words, lowercasing ASCII letters only. A null text returns an empty array."""
    return _raw_words(translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_count(text: Column) -> Column:
    return size(_raw_words(text)).cast("long")


def document_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that distinguishes rows with a duplicate or null id by their text."""
    return xxhash64("doc_id", "text")


def _raw_words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)


def _term(word: Column | str) -> Column:
    """Hash a lowercased word to a term. Collisions only add candidates, which verification then filters out."""
    return xxhash64(F.lower(word))


def _select_evaluated_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns ahead of an ``explode``, preventing Spark from recomputing them for each exploded row."""
    return df.select(inline(array(struct(*columns))))


def _replicate_across_salts(phrases: DataFrame, terms: DataFrame) -> DataFrame:
    """Replicate each phrase that has selected terms across all of its salted join keys."""
    salted = phrases.join(terms.select("phrase_key", "salts").distinct(), "phrase_key")
    replicated = salted.withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
    return materialize(
        replicated.select(
            "phrase", "label", xxhash64("phrase_key", "salt").alias("phrase_key")
        )
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An index of ``postings`` (``term``, ``doc_key``, ``position``) over ``documents`` (``doc_id``, ``text``)."""

    documents: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, phrases: DataFrame | None = None
    ) -> "PositionalIndex":
        """Build and materialize the postings, restricted to the words in ``phrases`` if given."""
        texts = _select_evaluated_once(
            documents, document_key().alias("doc_key"), "text"
        )
        words = texts.select(
            "doc_key", posexplode(_raw_words(col("text"))).alias("position", "word")
        )
        postings = words.select(_term("word").alias("term"), "doc_key", "position")
        if phrases is not None:
            terms = (
                phrases.select(explode("phrase").alias("word"))
                .select(_term("word").alias("term"))
                .distinct()
            )
            postings = lookup_join(postings, terms, "term", "left_semi", terms.count())
        return cls(documents.select("doc_id", "text"), materialize(postings))

    def search(
        self, phrases: DataFrame, slop: int = 0, max_lists: int = 2
    ) -> DataFrame:
        """Find all occurrences of each ``phrase`` (an array as from ``tokenize_words``) with a ``label`` of any type.

        Returns one row per document row, phrase row and occurrence: ``doc_id``, ``doc_key``, the document's
        ``n_words``, and the occurrence's ``start``, ``length`` and ``label``. Null and empty phrases never match.

        With ``slop``, the first word must be at ``start`` and each later word within ``slop`` of its expected
        position; one word in the text may then match several identical words in the phrase. ``max_lists`` caps the
        posting lists intersected per phrase, which affects cost but not results. ``phrases`` should be materialized.
        """
        phrases = phrases.select(
            "phrase", "label", xxhash64("phrase").alias("phrase_key")
        )
        terms = self._rarest_terms(phrases, max_lists)
        candidates = self._intersect(terms, slop).groupBy("doc_key")
        doc_candidates = candidates.agg(
            collect_list(struct("phrase_key", "start", "length")).alias("at")
        )
        texts = self.documents.withColumn("doc_key", document_key()).join(
            doc_candidates, "doc_key"
        )
        tokenized = _select_evaluated_once(
            texts, "doc_id", "doc_key", "at", tokenize_words(col("text")).alias("words")
        )

        start = col("start")
        prefix_len = least(start, lit(slop))
        excerpt_words = F.slice(
            "words", start - prefix_len + 1, prefix_len + col("length") + slop
        )
        excerpts = tokenized.select("doc_id", "doc_key", "words", inline("at"))
        excerpts = excerpts.withColumns(
            {"n_words": size("words").cast("long"), "words": excerpt_words}
        )

        def is_within_slop(word: Column, offset: Column) -> Column:
            lower = greatest(prefix_len + offset - slop, lit(0))
            return array_contains(
                F.slice("words", lower + 1, prefix_len + offset + slop + 1 - lower),
                word,
            )

        if slop:
            is_match = (get("words", prefix_len) == get("phrase", 0)) & array_min(
                transform("phrase", is_within_slop)
            )
        else:
            is_match = col("words") == col("phrase")
        matches = excerpts.join(
            _replicate_across_salts(phrases, terms), "phrase_key"
        ).filter(is_match)
        return matches.select(
            "doc_id", "doc_key", "n_words", "start", "length", "label"
        )

    def _rarest_terms(self, phrases: DataFrame, max_lists: int) -> DataFrame:
        """Select each phrase's rarest terms for intersection, skipping phrases with a term that has no postings."""
        length = size("phrase").alias("length")
        words = phrases.select(
            "phrase_key", length, posexplode("phrase").alias("offset", "word")
        )
        terms = words.select(
            "phrase_key", "length", "offset", _term("word").alias("term")
        ).distinct()
        term_counts = terms.join(
            self.postings.groupBy("term").count(), "term", "left"
        ).fillna({"count": 0})
        window = Window.partitionBy("phrase_key")
        ranked = term_counts.withColumns(
            {
                "rank": row_number().over(window.orderBy("count", "offset")),
                "least": F.min("count").over(window),
            }
        )
        selected = ranked.filter(
            (col("rank") <= max_lists)
            & col("count").between(1, _MAX_LIST_RATIO * col("least"))
        )
        bit = expr("shiftleft(1L, rank)")
        bitmasks = [bit.alias("bit"), bit_or(bit).over(window).alias("all_bits")]
        num_salts = least(
            ceil(col("least") / _PLACES_PER_SALT),
            lit(shuffle_partitions(phrases.sparkSession)),
        )
        return materialize(
            selected.select(
                "term",
                "phrase_key",
                "length",
                "offset",
                *bitmasks,
                num_salts.alias("salts"),
            )
        )

    def _intersect(self, terms: DataFrame, slop: int) -> DataFrame:
        """Intersect each phrase's selected posting lists into candidate starts, salting ``phrase_key`` by document."""
        postings = lookup_join(self.postings, terms, "term", "inner", terms.count())
        postings = postings.withColumn(
            "phrase_key", xxhash64("phrase_key", pmod("doc_key", "salts"))
        )
        start = col("position") - col("offset")
        starts = postings.withColumn(
            "start", explode(sequence(start - slop, start + slop)) if slop else start
        )
        candidates = starts.filter(col("start") >= 0).groupBy(
            "doc_key", "phrase_key", "start", "length", "all_bits"
        )
        return candidates.agg(bit_or("bit").alias("bits")).filter(
            col("bits") == col("all_bits")
        )
