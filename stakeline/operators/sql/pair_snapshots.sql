SELECT r.snapshot_date,
       coalesce(max(e.snapshot_date) FILTER (e.snapshot_date = r.snapshot_date),
                max(e.snapshot_date)) AS bridge_date,
       max(e.snapshot_date) FILTER (e.snapshot_date <= r.snapshot_date) AS known_bridge_date,
       bridge_date > r.snapshot_date AS looks_ahead
FROM (SELECT DISTINCT snapshot_date FROM owner_snapshots) r
LEFT JOIN (SELECT DISTINCT snapshot_date FROM enrollment_snapshots) e ON true
GROUP BY r.snapshot_date
