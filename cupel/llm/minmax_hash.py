"""Near-duplicate detection with min-max hashing (Ji et al., "Min-max hash for Jaccard similarity", 2013).

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard similarity, and
likewise for the maximum. Using both halves the number of permutations per signature. Sets that match on an LSH band
become candidates, and every link is verified against the full sets.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, struct, xxhash64
from xxhash import xxh3_128_digest

from cupel.llm.components import with_component
from cupel.llm.set_links import CHUNK_ELEMENTS, cluster_candidate_groups
from cupel.llm.tasks import Batches, map_batches
from cupel.llm.texts import to_binary_array, split_words
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import materialize


@dataclass(frozen=True)
class MinMaxHash:
    """Links documents (``doc_id``, ``text``) whose word shingles have a Jaccard similarity of at least ``threshold``.

    The band count is chosen so that a pair exactly at the threshold has a false-negative rate of at most
    ``miss_rate``. ``chunk_elements`` limits the number of shingles that a task compares at once.

    A text shorter than ``shingle_words`` forms a single shingle. Null texts, texts without words and rows with a null
    id are never linked. Rows with the same id count as one document, which can match on any of their texts. Other
    columns are ignored, and texts are never truncated.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6
    chunk_elements: int = CHUNK_ELEMENTS
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {self.threshold}"
            )

    @property
    def permutations(self) -> int:
        """The number of hash functions, which is half the signature length."""
        band_miss_rate = max(1 - self.threshold**self.band_rows, self.miss_rate)
        return self.band_rows * math.ceil(math.log(self.miss_rate, band_miss_rate) / 2)

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

        ``component_id`` is the smallest id in the connected component, and the document with that id is kept. Rows
        with a null id have no component and are kept.
        """
        sketches, forest = self._link(documents)
        return with_component(sketches.select("doc_id", "n_shingles"), "doc_id", forest)

    def drop_duplicates(self, documents: DataFrame) -> DataFrame:
        """Drop near-duplicate documents, preserving all columns. Also deduplicates rows by id and text."""
        duplicate_ids = self._link(documents)[1].select(col("node").alias("doc_id"))
        deduped = lookup_join(
            documents, duplicate_ids, "doc_id", "left_anti", duplicate_ids.count()
        )
        repeated_ids = documents.groupBy("doc_id").count().filter(col("count") > 1)
        # Ids are almost always unique, in which case another shuffle of the texts can be skipped.
        return (
            deduped
            if repeated_ids.isEmpty()
            else deduped.dropDuplicates(["doc_id", "text"])
        ).to(documents.schema)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minima under all permutations, followed by its maxima. Empty sets get all zeros."""
        factors, shifts = np.random.default_rng(self.seed).integers(
            0, 1 << 32, (2, self.permutations), np.uint32
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        extrema = np.zeros((len(offsets) - 1, 2, self.permutations), np.uint32)
        for i, (factor, shift) in enumerate(zip(factors | 1, shifts)):
            np.multiply(values, factor, out=permuted)
            permuted += shift
            extrema[non_empty, 0, i] = np.minimum.reduceat(permuted, starts)
            extrema[non_empty, 1, i] = np.maximum.reduceat(permuted, starts)
        return extrema.reshape(-1, 2 * self.permutations)

    def _link(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        doc_id = col("doc_id").cast("long")
        texts = documents.select(
            doc_id, xxhash64(doc_id, "text").alias("set_key"), "text"
        )
        schema = "doc_id long, set_key long, n_shingles long, digest binary, bands array<long>"
        sketches = materialize(map_batches(texts, self._sketch, schema, "text"))

        valid = sketches.filter(doc_id.isNotNull() & (col("n_shingles") > 0))
        representative = F.min(
            struct("doc_id", "set_key", col("n_shingles").alias("size"), "bands")
        ).alias("first")
        distinct_sets = valid.groupBy("digest").agg(
            representative, count("*").alias("copies")
        )
        distinct_sets = materialize(distinct_sets.select("digest", "copies", "first.*"))
        parents = distinct_sets.filter(col("copies") > 1).select(
            "digest", doc_id.alias("parent")
        )
        exact_matches = lookup_join(
            valid.select("digest", doc_id.alias("node")),
            parents,
            "digest",
            "inner",
            parents.count(),
        )

        members = materialize(_candidate_groups(distinct_sets))
        candidate_keys = members.select("set_key")
        candidates = lookup_join(
            texts, candidate_keys, "set_key", "left_semi", candidate_keys.count()
        ).dropDuplicates(["doc_id", "set_key"])
        shingle_sets = map_batches(
            candidates,
            self._shingle,
            "node long, set_key long, elements binary",
            "text",
        )
        known_edges = exact_matches.select("node", "parent")
        return sketches, cluster_candidate_groups(
            members,
            materialize(shingle_sets),
            known_edges,
            self.threshold,
            self.chunk_elements,
        )

    def _sketch(self, batches: Batches) -> Batches:
        # A band holds only minima or only maxima, so its rows come from different permutations.
        shape = (2 * self.permutations // self.band_rows, self.band_rows)
        weights = np.random.default_rng([self.seed, 1]).integers(0, 1 << 63, shape) | 1
        for batch in batches:
            shingles, offsets = split_words(batch["text"]).shingle_sets(
                self.shingle_words
            )
            bands = (
                self.signatures(shingles, offsets).reshape(-1, *shape) * weights
            ).sum(axis=2)
            digests = [
                xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "set_key": batch["set_key"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(digests, pa.binary()),
                    "bands": pa.FixedSizeListArray.from_arrays(
                        bands.ravel(), shape[0]
                    ).cast(pa.list_(pa.int64())),
                }
            )

    def _shingle(self, batches: Batches) -> Batches:
        for batch in batches:
            elements = to_binary_array(
                *split_words(batch["text"]).shingle_sets(self.shingle_words)
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "node": batch["doc_id"],
                    "set_key": batch["set_key"],
                    "elements": elements,
                }
            )


def _candidate_groups(sketches: DataFrame) -> DataFrame:
    """Group LSH buckets by their minimum ``set_key``, so duplicates are compared once rather than once per band."""
    entries = sketches.select("set_key", "size", explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(
        F.min("set_key").alias("pivot"), count("*").alias("sets")
    )
    candidate_buckets = buckets.filter(col("sets") > 1).select("band", "pivot")
    return (
        lookup_join(entries, candidate_buckets, "band", "inner")
        .select("pivot", "set_key", "size")
        .distinct()
    )
