WITH links AS (
    SELECT DISTINCT snapshot_date AS bridge_date,
           regexp_replace(e.enrollment_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
               AS enrollment_id,
           s.ccn
    FROM enrollment_snapshots e
    JOIN identifier_spellings s ON s.raw_ccn = e.ccn
    WHERE e.enrollment_id IS NOT NULL
)
SELECT *,
       count(*) OVER (PARTITION BY bridge_date, enrollment_id) AS agencies_of_enrollment,
       count(*) OVER (PARTITION BY bridge_date, ccn) AS enrollments_of_agency
FROM links
