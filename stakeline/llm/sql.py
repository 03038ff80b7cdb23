"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'),
           ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
),
addresses AS (
    SELECT page_id,
           translate(
               regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
               'abcdefghijklmnopqrstuvwxyz'
           ) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
ruled AS (
    SELECT *,
           (
               SELECT arg_max(r.host || r.path, length(r.host || r.path))
               FROM rules r
               WHERE ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
           ) AS rule
    FROM addresses a
)
SELECT page_id, a.host, a.path, rule,
       CASE
           WHEN rule IS NOT NULL THEN r.verdict
           WHEN regexp_matches(
               a.host,
               '(?s)(^|[^a-z])(casino|poker|bets|betting|adult|porn|xxx|pills|viagra|ads|spam)'
               || '([.]|[^a-z].*[.])'
           ) THEN 'block'
           ELSE 'allow'
       END AS verdict
FROM ruled a LEFT JOIN rules r ON a.rule = r.host || r.path
"""
