WITH reviewed AS (
    SELECT * FROM standing_reviews SEMI JOIN conform_owners USING (owner_id)
), matched AS (
    SELECT DISTINCT owner_id, phrase
    FROM conform_owners
    JOIN financial_phrases ON contains(lower(owner_type), phrase)
), flagged AS (
    SELECT reviewed_label, count(*) = 1 AS is_sole, unnest(list(phrase) || ['any']) AS phrase
    FROM matched
    JOIN reviewed USING (owner_id)
    GROUP BY owner_id, reviewed_label
)
SELECT phrase, count(reviewed_label) AS flagged_owners, count(*) FILTER (reviewed_label) AS hits,
       hits / nullif(flagged_owners, 0) AS "precision",
       hits / nullif((SELECT count(*) FROM reviewed WHERE reviewed_label), 0) AS recall,
       count(*) FILTER (is_sole AND reviewed_label) AS sole_hits,
       count(*) FILTER (is_sole AND NOT reviewed_label) AS sole_false_alarms
FROM (SELECT phrase FROM financial_phrases UNION ALL SELECT 'any')
LEFT JOIN flagged USING (phrase)
GROUP BY phrase
