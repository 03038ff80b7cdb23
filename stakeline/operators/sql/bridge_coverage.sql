WITH rosters AS (
    SELECT snapshot_date, count(*) AS total,
           count(*) FILTER (row_ord NOT IN (SELECT row_ord FROM bridge_owners)) AS lost
    FROM owner_snapshots
    GROUP BY ALL
), agencies AS (
    SELECT snapshot_date, count(q.ccn) AS rated, count(*) FILTER (q.ccn = o.ccn) AS linked,
           count(*) FILTER (q.ccn IS NULL) AS orphans
    FROM conform_quality q
    FULL JOIN ownership_features o USING (ccn, snapshot_date)
    GROUP BY ALL
)
SELECT snapshot_date, bridge_date, coalesce(total, 0) AS roster_rows,
       coalesce(lost, 0) AS unbridged_rows, coalesce(rated, 0) AS quality_agencies,
       coalesce(linked, 0) AS linked_agencies, coalesce(orphans, 0) AS orphan_agencies,
       linked / nullif(rated, 0) AS coverage
FROM (SELECT snapshot_date FROM quality_snapshots UNION SELECT snapshot_date FROM owner_snapshots)
LEFT JOIN pair_snapshots USING (snapshot_date)
LEFT JOIN rosters USING (snapshot_date)
LEFT JOIN agencies USING (snapshot_date)
