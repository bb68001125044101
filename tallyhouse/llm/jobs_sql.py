"""Brute-force DuckDB reference queries for the `jobs` that can be expressed in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, CAST(list_inner_product(q.components, v.components) AS BIGINT) AS score
    FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hexadecimal,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                  1 + (CAST('0x' || substr(hexadecimal, 1 + i // 8 * 10, 10) AS BIGINT) >> (35 - i % 8 * 5) & 31), 1)
           FOR i IN range(32)
       ], '') AS payload_digest,
       CASE WHEN page_id IS DISTINCT FROM response_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id IS DISTINCT FROM response_id THEN response_id END AS refers_to
FROM payloads
"""

URL_VERDICTS = r"""
WITH sites(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
patterns(pattern, regex) AS (
    SELECT '^' || word || '^', '(^|[^a-z0-9])' || word || '([^a-z0-9]|$)'
    FROM unnest(['casino', 'poker', 'bets', 'betting', 'pills', 'viagra', 'porn', 'xxx']) AS words(word)
    UNION ALL
    SELECT '||' || word || '^', '^([^/?]*\.)?' || word || '([^a-z0-9]|$)'
    FROM unnest(['spam', 'adult', 'ads', 'adserver']) AS words(word)
    UNION ALL
    VALUES ('/wp-login.php^', '/wp-login\.php([^a-z0-9]|$)'), ('/login?*redirect=', '(?s)/login\?.*redirect='),
           ('^sessionid=', '(^|[^a-z0-9])sessionid=')
),
urls AS (
    SELECT page_id,
           translate(coalesce(url, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
           regexp_extract(folded, '://([^/?#]*)', 1) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
matched AS (
    SELECT *,
           (SELECT max_by(s, length(s.host || s.path)) FROM sites s
            WHERE ends_with('.' || u.host, '.' || s.host) AND starts_with(u.path, s.path)) AS site,
           (SELECT max_by(pattern, (length(pattern), pattern)) FROM patterns
            WHERE regexp_matches(regexp_extract(u.folded, '://([^#]*)', 1), regex)) AS blocked_by
    FROM urls u
)
SELECT page_id, host, path, site.host || site.path AS rule,
       coalesce(site.verdict, CASE WHEN blocked_by IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
       CASE WHEN site IS NULL THEN blocked_by END AS pattern
FROM matched
"""
