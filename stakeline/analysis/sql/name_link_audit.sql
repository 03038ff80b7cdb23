WITH split AS (
    SELECT name, regexp_extract_all(lower(name), '[\pL\pN]+') AS words
    FROM (SELECT provider_name AS name FROM quality_snapshots
          UNION SELECT organization_name FROM enrollment_snapshots)
), names AS (
    SELECT name, array_to_string(CASE WHEN words[-1] IN ('llc', 'inc', 'lp', 'ltd', 'corp')
                                      THEN array_pop_back(words) ELSE words END, ' ') AS name_key
    FROM split
    WHERE name_key <> ''
), by_name AS (
    SELECT DISTINCT q.snapshot_date, q.ccn, true AS has_name_link,
           regexp_replace(e.enrollment_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
               AS enrollment_id
    FROM conform_quality q
    JOIN names a ON a.name = q.provider_name
    JOIN names b ON b.name_key = a.name_key
    JOIN enrollment_snapshots e
        ON e.organization_name = b.name AND e.snapshot_date = q.snapshot_date
    WHERE e.enrollment_id IS NOT NULL
), by_id AS (
    SELECT q.snapshot_date, q.ccn, enrollment_id, true AS has_id_link
    FROM conform_quality q
    JOIN distinct_bridge b ON b.ccn = q.ccn AND b.bridge_date = q.snapshot_date
)
SELECT snapshot_date, count(has_id_link) AS id_links, count(has_name_link) AS name_links,
       count(*) FILTER (has_id_link AND has_name_link) AS shared_links,
       shared_links / nullif(name_links, 0) AS "precision",
       shared_links / nullif(id_links, 0) AS recall
FROM by_id
FULL JOIN by_name USING (snapshot_date, ccn, enrollment_id)
GROUP BY snapshot_date
