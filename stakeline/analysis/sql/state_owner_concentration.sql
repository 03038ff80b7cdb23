WITH sizes AS (
    SELECT snapshot_date, state_label AS state, count(*) AS size
    FROM panel_labels
    LEFT JOIN agency_controllers USING (ccn, snapshot_date)
    GROUP BY snapshot_date, state_label, owner_id, CASE WHEN owner_id IS NULL THEN ccn END
), shares AS (
    SELECT *, size / sum(size) OVER w AS share, row_number() OVER (w ORDER BY size DESC) AS place
    FROM sizes
    WINDOW w AS (PARTITION BY snapshot_date, state)
)
SELECT snapshot_date, state, CAST(sum(size) AS BIGINT) AS agencies, count(*) AS control_groups,
       max(share) AS largest_share, sum(share) FILTER (place <= 4) AS top_four_share,
       10000 * sum(share * share) AS hhi
FROM shares
GROUP BY snapshot_date, state
