WITH stakes AS (
    SELECT o.snapshot_date, o.enrollment_id, owner_id,
           max(pct) FILTER (pct BETWEEN 0 AND 100) AS stake
    FROM conform_owners o
    JOIN owner_snapshots USING (row_ord)
    WHERE role_code_owner = '10' AND o.enrollment_id IS NOT NULL
    GROUP BY ALL
)
SELECT snapshot_date, enrollment_id, count(*) AS direct_owners,
       count(*) - count(stake) AS unknown_stakes,
       CAST(round(coalesce(sum(CAST(stake AS DECIMAL(18, 12))), 0), 2) AS DOUBLE) AS total_pct,
       CASE WHEN total_pct > 100.5 THEN 'over' WHEN unknown_stakes > 0 THEN 'unknown'
            WHEN total_pct < 99.5 THEN 'under' ELSE 'ok' END AS verdict
FROM stakes
GROUP BY snapshot_date, enrollment_id
