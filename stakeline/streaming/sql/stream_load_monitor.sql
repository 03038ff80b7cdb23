WITH loads AS (
    SELECT 'hha_quality' AS source_key, snapshot_date, loaded_at, ccn IS NOT NULL AS has_key
    FROM quality_snapshots
    LEFT JOIN identifier_spellings ON raw_ccn = cms_certification_number_ccn
    UNION ALL
    SELECT 'hha_owners', snapshot_date, loaded_at, regexp_matches(enrollment_id, '[^\s\v\x85\pZ]')
    FROM owner_snapshots
    UNION ALL
    SELECT 'hha_enrollments', snapshot_date, loaded_at,
           s.ccn IS NOT NULL AND regexp_matches(enrollment_id, '[^\s\v\x85\pZ]')
    FROM enrollment_snapshots e
    LEFT JOIN identifier_spellings s ON s.raw_ccn = e.ccn
), dated AS (
    SELECT *, CAST(loaded_at AS DATE) AS load_date FROM loads
)
SELECT source_key, load_date, count(*) AS loaded_rows,
       count(*) FILTER (load_date > snapshot_date) AS late_rows,
       CAST(max(load_date - snapshot_date) AS INTEGER) AS max_delay_days,
       count(*) FILTER (has_key IS NOT TRUE) AS keyless_rows
FROM dated
GROUP BY source_key, load_date
