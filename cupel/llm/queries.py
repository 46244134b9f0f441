"""Predefined corpus queries over the ``documents``, ``embeddings``, ``labels`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    substring,
    xxhash64,
    zeroifnull,
)

from cupel.llm.decontamination import Decontaminator
from cupel.llm.grid_join import find_embedding_duplicates
from cupel.llm.languages import LanguageIdentifier
from cupel.llm.minmax_hash import MinMaxHash
from cupel.llm.packing import HarmonicPacker
from cupel.llm.quality import QualityClassifier, text_statistics
from cupel.llm.sharding import assign_shards
from cupel.llm.text_scoring import TextScorer
from cupel.llm.token_counts import token_count
from cupel.llm.vocabularies import ID_BYTES, tokenizer_path
from cupel.operators.joins import lookup_join
from cupel.sources.datasets import read_table
from cupel.sources.scratch import materialize

MIN_QUALITY = 0.3
TOKEN_LIMIT = 4_096
SHARDS = 8


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null IDs."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.9, marking the first of each cluster as kept."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with 5-word shingle Jaccard similarity >= 0.85, marking the first of each cluster as kept."""
    return MinMaxHash(threshold=0.85).groups(read_table(spark, data_dir, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per piece, with its position and packed ``ids``."""
    sequences = HarmonicPacker(tokenizer_path("byte_bpe_50k.json"), end_id=1).pack(
        documents
    )
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    pieces = pieces.withColumn(
        "ids", substring("ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document piece to its training sequence, with a checksum of its token IDs."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def fit_quality(statistics: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train a classifier on document ``statistics`` and ``quality`` labels, holding out a fifth for evaluation.

    Labels other than 0 and 1 are ignored, and multiple labels for the same document are averaged.
    """
    train_labels = labels.filter(col("quality").isin(0, 1) & ~in_fold(0, 5))
    mean_labels = train_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    return QualityClassifier.fit(
        materialize(lookup_join(statistics, mean_labels, "doc_id", "inner"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on the labelled documents."""
    documents = read_table(spark, data_dir, "documents")
    statistics = materialize(
        documents.select("doc_id", text_statistics(col("text")).alias("statistics"))
    )
    classifier = fit_quality(statistics, read_table(spark, data_dir, "labels"))
    score = classifier.probability(col("statistics"))
    scored = statistics.select(
        "doc_id", in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds, alongside a unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    scorer = TextScorer.fit(documents.filter(~held_out))
    train_tokens = lit(scorer.train_tokens).cast("long").alias("train_tokens")
    scores = scorer.score(documents).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 4,096-token context window."""
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        token_count(col("text"), tokenizer_path("piece_bpe_32k.model")).alias(
            "n_tokens"
        ),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def identify_language(documents: DataFrame) -> Column:
    """Return a language prediction column, training on the documents' labels with a third held out for evaluation."""
    return LanguageIdentifier.fit(documents.filter(~in_fold(1, 3))).identify(
        col("text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The score is the margin, and low-margin predictions are not accepted."""
    documents = read_table(spark, data_dir, "documents")
    predicted = documents.select(
        "doc_id", in_fold(1, 3), identify_language(documents).alias("found")
    )
    return (
        predicted.select("*", "found.*")
        .drop("found")
        .toDF("doc_id", "held_out", "lang_pred", "score", "accepted")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, keeping identical texts in the same shard."""
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (_text_bytes() + 1).alias("size"),
        zeroifnull(crc32("text")).alias("text_crc32"),
        xxhash64("text").alias("group"),
    )
    sharded = assign_shards(metadata, col("group"), col("size"), col("doc_id"), SHARDS)
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-gram benchmark matches, with a digest of the matched item IDs."""
    decontaminator = Decontaminator(read_table(spark, data_dir, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontaminator.report(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def _text_bytes() -> Column:
    return zeroifnull(octet_length("text")).cast("long")
