"""Reference DuckDB SQL that the tests use to compute expected results for this package's queries."""

_ASCII_CASES = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

NEAR_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_ASCII_CASES}), '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS overlap
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE a <> b AND 100 * overlap >= 80 * (x.n_shingles + y.n_shingles - overlap)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

URL_VERDICTS = f"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
),
urls AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_CASES}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
forms AS (
    SELECT page_id, true AS as_written, host, path FROM urls
    UNION ALL
    SELECT page_id, false, regexp_replace(string_split(host, '@')[-1], '[.]*(:[0-9]*)?$', ''),
           list_reduce(string_split(url_decode(path), '/'), lambda so_far, segment: CASE
               WHEN segment = '..' THEN regexp_replace(so_far, '/[^/]*$', '')
               WHEN segment IN ('', '.') THEN so_far
               ELSE so_far || '/' || segment
           END) || if(regexp_matches(url_decode(path), '(^|/[.]?[.]?)$'), '/', '')
    FROM urls
),
fitting AS (
    SELECT page_id, as_written, rule_host || rule_path AS name, verdict
    FROM forms JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY as_written DESC, length(name) DESC) = 1
)
SELECT page_id, host, path, if(as_written, name, NULL) AS rule, coalesce(verdict, 'allow') AS verdict,
       if(as_written, NULL, name) AS fallback_rule
FROM urls LEFT JOIN fitting USING (page_id)
"""
