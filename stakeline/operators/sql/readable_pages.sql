-- Every distinct readable response with its records, and whether it is the one that counts.
WITH envelopes AS (
    SELECT DISTINCT page_id, portal, dataset_id, pull_date, page_offset, page_size,
           TRY_CAST(body AS JSON) AS doc,
           CASE WHEN portal = 'dcat' AND json_type(doc) = 'ARRAY' THEN doc
                WHEN portal = 'dcat' AND json_type(doc) = 'OBJECT'
                THEN coalesce(json_extract(doc, '$.data'), 'null')
                WHEN portal = 'pdc' AND json_type(doc) = 'OBJECT'
                THEN coalesce(json_extract(doc, '$.results'), 'null') END AS content
    FROM api_pages
), listed AS (
    SELECT * EXCLUDE (doc, content), json_extract(content, '$[*]') AS records
    FROM envelopes
    WHERE json_type(content) IN ('ARRAY', 'NULL')
)
SELECT *, page_id = min(page_id) OVER (PARTITION BY portal, dataset_id, pull_date, page_offset)
           AS counts
FROM listed
WHERE len(list_filter(records, lambda record: json_type(record) <> 'OBJECT')) = 0
