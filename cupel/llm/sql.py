"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

_REACHABLE_CTE = """reachable(node, reached) AS (
    SELECT node, node FROM nodes UNION SELECT node, b FROM reachable JOIN links ON reached = a
)"""


def _word_ngrams(n: int) -> str:
    """Build SQL for the n-grams of ``words`` as strings. A non-empty list shorter than ``n`` yields one n-gram."""
    starts = f"range(greatest(len(words) - {n - 1}, least(len(words), 1)))"
    return f"list_transform({starts}, lambda start: array_to_string(words[start + 1 : start + {n}], ' '))"


EMBEDDING_GROUPS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS node FROM embeddings), usable AS MATERIALIZED (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
      AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
), links AS MATERIALIZED (
    SELECT one.vec_id AS a, other.vec_id AS b FROM usable one, usable other
    WHERE a <> b AND list_cosine_similarity(one.vector, other.vector) >= 0.9
), {_REACHABLE_CTE}
SELECT node AS vec_id, (SELECT count(*) FROM links WHERE a = node) AS n_links, min(reached) AS component_id,
       node = min(reached) AS kept
FROM reachable GROUP BY node
"""

TEXT_GROUPS = f"""
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT doc_id AS node, list_distinct({_word_ngrams(5)}) AS shingles
    FROM (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents)
), held AS MATERIALIZED (
    SELECT node, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes
), links AS MATERIALIZED (
    SELECT one.node AS a, other.node AS b FROM held one JOIN held other USING (shingle)
    GROUP BY a, b, one.size, other.size HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), {_REACHABLE_CTE}
SELECT node AS doc_id, len(shingles) AS n_shingles, component_id, node = component_id AS kept
FROM nodes JOIN (SELECT node, min(reached) AS component_id FROM reachable GROUP BY node) USING (node)
"""

CONTAMINATION = f"""
WITH windows AS MATERIALIZED (
    SELECT item_id, least(len(words), 13) AS width, unnest({_word_ngrams(13)}) AS run
    FROM (SELECT item_id, {_ALPHANUMERIC_TOKENS} AS words FROM benchmark)
), texts AS MATERIALIZED (
    SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents
), runs AS (
    SELECT doc_id, width, unnest(range(len(words))) AS start, unnest(
        list_transform(range(len(words)), lambda place: array_to_string(words[place + 1 : place + width], ' '))
    ) AS run
    FROM texts, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))) AS items
    FROM (SELECT *, unnest(range(start, start + width)) AS place FROM runs JOIN windows USING (width, run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
