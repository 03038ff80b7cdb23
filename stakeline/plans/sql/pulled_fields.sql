-- Every field of every record that belongs to the pull of a resolved source.
SELECT source_key, pull_date AS snapshot_date, raw_header, raw_value,
       trim(regexp_replace(raw_header, '[^\pL\pN_]', ' ', 'g')) AS words,
       lower(regexp_replace(words, '[ _]+', '_', 'g')) AS column_name
FROM discover_sources
JOIN scan_pages USING (portal, dataset_id, pull_date)
WHERE page_id IN (SELECT page_id FROM limit_pages WHERE in_scan)
