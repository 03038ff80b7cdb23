WITH filled AS (
    SELECT page_id, count(raw_value) AS filled_values FROM scan_pages GROUP BY page_id
)
SELECT portal, dataset_id, pull_date, count(*) AS responses,
       count(*) - count(counts) AS unreadable_responses, count(*) FILTER (counts) AS stored_pages,
       CAST(coalesce(sum(len(records)) FILTER (counts), 0) AS BIGINT) AS stored_records,
       CAST(coalesce(sum(filled_values), 0) AS BIGINT) AS stored_values
FROM (SELECT DISTINCT page_id, portal, dataset_id, pull_date FROM api_pages)
LEFT JOIN readable_pages USING (page_id, portal, dataset_id, pull_date)
LEFT JOIN filled USING (page_id)
GROUP BY portal, dataset_id, pull_date
