WITH records AS (
    SELECT page_id, portal, dataset_id, pull_date,
           page_offset + generate_subscripts(records, 1) - 1 AS row_ord, unnest(records) AS record
    FROM readable_pages
    WHERE counts
), fields AS (
    SELECT * EXCLUDE (record), unnest(json_keys(record)) AS raw_header,
           unnest(json_extract_string(record, '$.*')) AS text,
           generate_subscripts(json_keys(record), 1) AS place
    FROM records
)
SELECT page_id, portal, dataset_id, pull_date, row_ord, raw_header,
       last(text ORDER BY place) AS raw_value
FROM fields
GROUP BY ALL
