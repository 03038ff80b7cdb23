SELECT portal, dataset_id, pull_date, page_offset, page_id, len(records) AS record_count,
       count(*) FILTER (len(records) < page_size OR len(records) = 0)
           OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0 AS in_scan,
       in_scan AND row_number() OVER w <= 2 AS in_capped_scan
FROM (SELECT DISTINCT portal, dataset_id, pull_date, page_offset FROM api_pages)
LEFT JOIN (SELECT * FROM readable_pages WHERE counts)
    USING (portal, dataset_id, pull_date, page_offset)
WINDOW w AS (PARTITION BY portal, dataset_id, pull_date ORDER BY page_offset)
