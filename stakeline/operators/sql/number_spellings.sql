-- The value of every text in a numeric column that can be read as a number.
WITH written AS (
    SELECT quality_of_patient_care_star_rating AS raw_value FROM quality_snapshots
    UNION SELECT hhcahps_survey_summary_star_rating FROM quality_snapshots
    UNION SELECT percentage_ownership FROM owner_snapshots
    UNION SELECT total_performance_score FROM performance_scores
), stripped AS (
    SELECT raw_value, replace(raw_value, ',', '') AS plain,
           lower(regexp_replace(plain, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS text
    FROM written
)
SELECT raw_value, CAST(text AS DOUBLE) AS number
FROM stripped
WHERE regexp_full_match(text, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)')
