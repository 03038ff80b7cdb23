WITH contents AS (
    SELECT 'hha_quality' AS source_key, snapshot_date,
           [cms_certification_number_ccn, provider_name, state, quality_of_patient_care_star_rating,
            hhcahps_survey_summary_star_rating, type_of_ownership, footnote] AS content
    FROM quality_snapshots
    UNION
    SELECT 'hha_owners', snapshot_date,
           [enrollment_id, associate_id_owner, owner_name, type_owner, role_code_owner,
            role_text_owner, association_date_owner, percentage_ownership]
    FROM owner_snapshots
    UNION
    SELECT 'hha_enrollments', snapshot_date,
           [enrollment_id, ccn, associate_id, organization_name, state]
    FROM enrollment_snapshots
), sizes AS (
    SELECT source_key, snapshot_date, count(*) AS size,
           lag(snapshot_date) OVER w AS previous_date, lag(count(*)) OVER w AS size_before
    FROM contents
    GROUP BY source_key, snapshot_date
    WINDOW w AS (PARTITION BY source_key ORDER BY snapshot_date)
)
SELECT s.source_key, s.snapshot_date, previous_date, size - count(b.content) AS added_rows,
       size_before - count(b.content) AS removed_rows, count(b.content) AS kept_rows,
       added_rows + removed_rows = 0 AS is_stale
FROM sizes s
JOIN contents a USING (source_key, snapshot_date)
LEFT JOIN contents b
    ON b.source_key = s.source_key AND b.snapshot_date = previous_date
    AND to_json(b.content) = to_json(a.content)
WHERE previous_date IS NOT NULL
GROUP BY s.source_key, s.snapshot_date, previous_date, size, size_before
