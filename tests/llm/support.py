"""Synthetic corpora and pure-Python reference implementations for testing the operators."""

import random
import re
import string

from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bands band block cells component_id copies count digest doc_key elements found hit_id ids item_ids kept key label "
    "n_words node parent phrase position rank row score set_key size start statistics stripe term token words _salt"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words, syllables="ka ki lo mu ne pa ri so tu ve"):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def edge_case_documents():
    """Return synthetic records with nulls, empty, blank and very long texts, a duplicate row and a duplicate ID."""
    duplicate_record = (7, generate_text("repeated", 30))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "Word"),
        (5, "É é   ǅ\x00 梦 🙂 <s> <|endoftext|>"),
        (None, generate_text("nameless", 30)),
        (None, None),
        duplicate_record,
        duplicate_record,
        (8, generate_text("one", 30)),
        (8, generate_text("other", 30)),
        (-(2**63), generate_text("long", 60_000)),
    ]


def documents(spark, records, schema=DOCUMENT_SCHEMA, partitions=2):
    """Build a DataFrame from the records, adding columns whose names collide with the operators' internal columns."""
    df = frame(spark, schema, records).repartition(partitions)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def extract_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_LOWER))


def connected_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
