WITH listed AS (
    SELECT o.enrollment_id, owner_id, o.snapshot_date, bool_or(is_financial) AS is_financial,
           CAST(o.snapshot_date - min(day) AS INTEGER) AS days
    FROM conform_owners o
    JOIN owner_snapshots USING (row_ord)
    LEFT JOIN date_spellings ON raw_date = association_date_owner
    WHERE o.enrollment_id IS NOT NULL AND owner_id IS NOT NULL
    GROUP BY o.enrollment_id, owner_id, o.snapshot_date
), arrived AS (
    SELECT * FROM listed
    QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY enrollment_id, owner_id)
        AND snapshot_date > min(snapshot_date) OVER (PARTITION BY enrollment_id)
)
SELECT snapshot_date, is_financial, count(*) AS arrivals, count(*) - count(days) AS undated,
       list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_lag_days,
       list(days ORDER BY days NULLS LAST)[(9 * count(days) + 9) // 10] AS p90_lag_days
FROM arrived
GROUP BY snapshot_date, is_financial
