"""DuckDB reference implementations of the predefined queries, for the parts that can be expressed in SQL."""

TOP_K_VECTORS = """
WITH usable AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
)
SELECT q.vec_id AS query_id,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY list_dot_product(q.vector, c.vector) DESC, c.vec_id)::INTEGER
           AS rank,
       c.vec_id,
       list_dot_product(q.vector, c.vector)::BIGINT AS score
FROM usable q JOIN usable c ON q.vec_id % 100 = 0 AND q.vec_id != c.vec_id
QUALIFY rank <= 10
"""

# The URL filter output columns that depend only on the rules.
URL_RULE_MATCHES = """
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(host, path) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT p.page_id, p.host, p.path, max_by(r.host || r.path, len(r.host || r.path)) AS rule
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
GROUP BY p.page_id, p.host, p.path
"""

# The source mix output columns that do not depend on sampling.
SOURCE_SIZES = r"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents)
"""
