WITH written AS (
    SELECT * FROM pull_snapshots
    WHERE status = 'written' AND source_key IN ('hha_quality', 'hha_owners', 'hha_enrollments')
)
SELECT source_key, snapshot_date,
       CASE WHEN status IS NULL THEN 'kept' WHEN stored_rows IS NULL THEN 'added'
            ELSE 'replaced' END AS outcome,
       coalesce(stored_rows, 0) AS rows_before, coalesce(row_count, stored_rows) AS rows_after
FROM stored_snapshots
FULL JOIN written USING (source_key, snapshot_date)
