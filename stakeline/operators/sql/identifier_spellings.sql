-- The clean form of every way in which a certification number is written.
WITH written AS (
    SELECT cms_certification_number_ccn AS raw_ccn FROM quality_snapshots
    UNION SELECT ccn FROM enrollment_snapshots
    UNION SELECT ccn FROM performance_scores
), stripped AS (
    SELECT raw_ccn,
           upper(regexp_replace(raw_ccn, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS text,
           regexp_replace(text, '\.0$', '') AS bare
    FROM written
)
SELECT raw_ccn,
       regexp_extract(bare, '^[+-]?') || repeat('0', 6 - length(bare))
           || regexp_replace(bare, '^[+-]', '') AS ccn
FROM stripped
WHERE text NOT IN ('', 'NA', 'NAN', 'NONE')
