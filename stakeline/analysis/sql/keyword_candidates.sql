WITH words AS (
    SELECT DISTINCT owner_id, unnest(regexp_extract_all(lower(owner_type), '[\pL\pN]+')) AS word
    FROM conform_owners
    ANTI JOIN (SELECT owner_id FROM conform_owners WHERE is_financial) USING (owner_id)
), counted AS (
    SELECT word, count(*) AS n, count(*) FILTER (reviewed_label) AS new_hits, new_hits / n AS p,
           CAST(1.96 AS DOUBLE) AS z
    FROM words
    JOIN standing_reviews USING (owner_id)
    GROUP BY word
)
SELECT word, new_hits, n - new_hits AS new_false_alarms,
       (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
           AS precision_floor
FROM counted
WHERE new_hits > 0
