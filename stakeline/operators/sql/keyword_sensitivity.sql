WITH variants AS (
    SELECT phrase AS dropped_phrase FROM financial_phrases UNION ALL SELECT 'none'
), flagged AS (
    SELECT DISTINCT dropped_phrase, ccn, b.snapshot_date, true AS hit
    FROM bridge_owners b
    JOIN conform_owners USING (row_ord)
    JOIN financial_phrases ON contains(lower(owner_type), phrase)
    JOIN variants ON dropped_phrase <> phrase
), panels AS (
    SELECT dropped_phrase, ccn, hit IS NOT NULL AS flag,
           lag(hit IS NOT NULL)
               OVER (PARTITION BY dropped_phrase, ccn ORDER BY snapshot_date) AS was
    FROM conform_quality
    JOIN variants ON true
    LEFT JOIN flagged USING (dropped_phrase, ccn, snapshot_date)
)
SELECT dropped_phrase, count(*) FILTER (flag) AS flagged_rows,
       count(DISTINCT ccn) FILTER (flag) AS flagged_agencies,
       flagged_rows / nullif(count(ccn), 0) AS flagged_share,
       count(*) FILTER (flag AND NOT was) AS transitions
FROM variants
LEFT JOIN panels USING (dropped_phrase)
GROUP BY dropped_phrase
