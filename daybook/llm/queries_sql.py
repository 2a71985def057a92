"""Independent DuckDB SQL reference implementations of selected corpus queries."""

ARCHIVED_PAGES_SQL = """
WITH hashed AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits FROM pages
), ranked AS (
    SELECT *, row_number() OVER copies AS place, first_value(page_id) OVER copies AS original
    FROM hashed WINDOW copies AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, i, 5))::INT] FOR i IN range(1, 160, 5)],
           ''
       ) AS payload_digest,
       if(place = 1, 'response', 'revisit') AS record_type,
       if(place = 1, NULL, original) AS refers_to
FROM ranked
"""

VECTOR_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS partner FROM usable one JOIN usable other USING (label)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.93
), reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reach.vec_id, partner FROM reach JOIN links ON links.vec_id = reached
), components AS (
    SELECT vec_id, min(reached) AS component_id FROM reach GROUP BY vec_id
)
SELECT vec_id, count(partner) AS n_links, component_id, vec_id = component_id AS kept
FROM components LEFT JOIN links USING (vec_id) GROUP BY vec_id, component_id
"""
