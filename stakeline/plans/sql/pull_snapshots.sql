WITH scans AS (
    SELECT portal, dataset_id, pull_date, bool_or(page_id IS NULL) AS is_broken,
           CAST(sum(record_count) AS BIGINT) AS records
    FROM limit_pages
    WHERE in_scan
    GROUP BY ALL
), headers AS (
    SELECT source_key, snapshot_date AS pull_date, count(DISTINCT raw_header) AS spellings,
           CAST(count(DISTINCT column_name) AS INTEGER) AS names
    FROM pulled_fields
    GROUP BY ALL
)
SELECT source_key, pull_date AS snapshot_date, dataset_id,
       CASE WHEN is_broken IS NULL THEN 'missing' WHEN is_broken OR names < spellings THEN 'failed'
            WHEN records = 0 THEN 'empty' ELSE 'written' END AS status,
       CASE WHEN status = 'written' THEN records ELSE 0 END AS row_count,
       CASE WHEN status = 'written' THEN coalesce(names, 0) ELSE 0 END AS column_count
FROM discover_sources
LEFT JOIN scans USING (portal, dataset_id, pull_date)
LEFT JOIN headers USING (source_key, pull_date)
