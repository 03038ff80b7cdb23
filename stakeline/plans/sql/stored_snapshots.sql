-- The raw rows of each snapshot in the three snapshot tables.
SELECT source_key, snapshot_date, count(*) AS stored_rows
FROM (
    SELECT 'hha_quality' AS source_key, snapshot_date FROM quality_snapshots
    UNION ALL SELECT 'hha_owners', snapshot_date FROM owner_snapshots
    UNION ALL SELECT 'hha_enrollments', snapshot_date FROM enrollment_snapshots
)
GROUP BY ALL
