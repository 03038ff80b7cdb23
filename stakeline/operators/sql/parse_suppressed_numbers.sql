SELECT field_name, raw_value, number AS parsed_value, count(*) AS row_count
FROM (
    SELECT 'quality_star' AS field_name, quality_of_patient_care_star_rating AS raw_value
    FROM quality_snapshots
    UNION ALL SELECT 'survey_star', hhcahps_survey_summary_star_rating FROM quality_snapshots
    UNION ALL SELECT 'pct', percentage_ownership FROM owner_snapshots
)
LEFT JOIN number_spellings USING (raw_value)
WHERE raw_value IS NOT NULL
GROUP BY ALL
