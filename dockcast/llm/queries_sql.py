"""Brute-force DuckDB equivalents of the corpus queries expressible in SQL, used as reference results in tests."""

WARC_REVISITS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS last_id FROM pages
), judged AS (
    SELECT page_id, payload, CASE WHEN strlen(payload) >= 1000 THEN nullif(last_id, page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM judged
"""

_FINITE_VECTORS = """
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
"""

TOP_K_SEARCH = f"""
WITH quantized AS (
    SELECT vec_id, [floor(1024 * x) FOR x IN vector] AS vector FROM ({_FINITE_VECTORS})
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.vector, c.vector) AS BIGINT) AS score
    FROM quantized q JOIN quantized c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""

EMBEDDING_NEAR_DEDUP = f"""
WITH RECURSIVE usable AS (
    SELECT * FROM ({_FINITE_VECTORS}) WHERE len([x FOR x IN vector IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
), reachable(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reachable r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reachable r
GROUP BY vec_id
"""
