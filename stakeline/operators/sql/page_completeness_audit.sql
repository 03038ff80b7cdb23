WITH offsets AS (
    SELECT l.*, record_count < page_size OR record_count = 0 AS is_short,
           lag(l.page_offset + record_count, 1, 0)
               OVER (PARTITION BY l.portal, l.dataset_id, l.pull_date ORDER BY l.page_offset)
               AS expected
    FROM limit_pages l
    LEFT JOIN readable_pages USING (page_id)
)
SELECT portal, dataset_id, pull_date, count(*) FILTER (in_scan) AS page_count,
       CAST(coalesce(sum(o.record_count) FILTER (in_scan), 0) AS BIGINT) AS record_count,
       count(*) FILTER (in_scan AND page_id IS NULL) AS unreadable_count,
       count(*) FILTER (in_scan AND page_offset <> expected) AS gap_count,
       count(*) FILTER (is_short) > 0 AS has_end,
       count(*) FILTER (NOT in_scan) AS surplus_count,
       has_end AND unreadable_count = 0 AND gap_count = 0 AS is_complete
FROM offsets o
GROUP BY portal, dataset_id, pull_date
