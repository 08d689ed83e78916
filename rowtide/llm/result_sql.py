"""DuckDB reference queries for the jobs that can be expressed in SQL, using their default settings."""

STRIPPED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines
), totals AS (
    SELECT source, count(*) AS total FROM documents GROUP BY source
), boilerplate AS (
    SELECT k.source, bare
    FROM keyed k JOIN totals t ON k.source IS NOT DISTINCT FROM t.source
    WHERE bare <> ''
    GROUP BY k.source, bare, total
    HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) / total > 0.02::DOUBLE
), judged AS (
    SELECT doc_id, count(*) AS n_lines, count(b.bare) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (b.bare IS NULL), '') AS text
    FROM keyed k LEFT JOIN boilerplate b ON k.source IS NOT DISTINCT FROM b.source AND k.bare = b.bare
    GROUP BY doc_id
)
SELECT doc_id, source, j.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN judged j USING (doc_id)
"""

BEST_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""
