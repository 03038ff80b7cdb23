-- One row per agency, roster date and identified owner, with the agency's neighbouring dates.
WITH held AS (
    SELECT ccn, snapshot_date, owner_id, max(pct) AS pct, bool_or(is_financial) AS is_financial,
           max(pct) FILTER (pct > 50 AND pct <= 100) AS majority_pct
    FROM bridge_owners
    WHERE owner_id IS NOT NULL
    GROUP BY ccn, snapshot_date, owner_id
), rosters AS (
    SELECT ccn, snapshot_date, count(*) AS roster_size, lag(count(*)) OVER w AS size_before,
           row_number() OVER w AS roster_number, lag(snapshot_date) OVER w AS previous_date,
           lead(snapshot_date) OVER w AS next_date
    FROM held
    GROUP BY ccn, snapshot_date
    WINDOW w AS (PARTITION BY ccn ORDER BY snapshot_date)
)
SELECT h.*, r.* EXCLUDE (ccn, snapshot_date), b.owner_id IS NOT NULL AS stayed
FROM held h
JOIN rosters r USING (ccn, snapshot_date)
LEFT JOIN held b ON b.ccn = h.ccn AND b.owner_id = h.owner_id AND b.snapshot_date = previous_date
