"""Brute-force DuckDB SQL versions of selected queries, used as a reference to validate the operators."""

from daymark.llm.queries import URL_RULES_SQL

URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
    coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN ({URL_RULES_SQL}) AS rules
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""

FINITE_VECTORS_SQL = """
SELECT vec_id, embedding::DOUBLE[] AS vector
FROM embeddings
WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
"""

NEAREST_EMBEDDINGS_SQL = f"""
WITH whole AS (
    SELECT vec_id, [floor(1024 * x) FOR x IN vector] AS vector FROM ({FINITE_VECTORS_SQL})
),
scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM whole AS asking JOIN whole AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 10
"""

EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE usable AS (FROM ({FINITE_VECTORS_SQL}) WHERE len([x FOR x IN vector IF x <> 0]) > 0),
links AS (
    SELECT own.vec_id, other.vec_id AS partner
    FROM usable AS own JOIN usable AS other ON own.vec_id <> other.vec_id
    WHERE list_cosine_similarity(own.vector, other.vector) >= 0.9
),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, partner FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""
