"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the source table directory. All stages except the last
filter their input and preserve all of its columns, regardless of name. Empty input produces empty output, ids may
be null or duplicated, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.llm.decontamination import Decontaminator
from cupel.llm.minmax_hash import MinMaxHash
from cupel.llm.quality import text_statistics
from cupel.llm.queries import (
    MIN_QUALITY,
    fit_quality,
    identify_language,
    pack_documents,
)
from cupel.sources.datasets import read_table
from cupel.sources.scratch import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, or whose text is null or contains no letters.

    The language model is trained on the documents' own ``lang`` labels. Unlabelled documents can still pass, but if
    no document is labelled, there are no known languages and all documents are dropped.
    """
    return docs.filter(identify_language(docs)["accepted"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality and those with no words. Without labels, only the latter are dropped."""
    statistics = text_statistics(col("text"))
    classifier = fit_quality(
        docs.select("doc_id", statistics.alias("statistics")),
        read_table(spark, sf_dir, "labels"),
    )
    return docs.filter(classifier.probability(statistics) >= MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates (similarity >= 0.8).

    Identical rows are deduplicated. Documents with no words or no id belong to no component and are kept.
    """
    return MinMaxHash(threshold=0.8).drop_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark. Null and empty texts are kept."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_contaminated(
        docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
