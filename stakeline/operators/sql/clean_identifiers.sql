SELECT source_key, row_ord, raw_ccn, ccn
FROM (
    SELECT 'hha_quality' AS source_key, row_ord, cms_certification_number_ccn AS raw_ccn
    FROM quality_snapshots
    UNION ALL SELECT 'hha_enrollments', row_ord, ccn FROM enrollment_snapshots
)
LEFT JOIN identifier_spellings USING (raw_ccn)
