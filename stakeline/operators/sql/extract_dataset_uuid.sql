SELECT doc_id, item_pos, pull_date, title, dataset_id
FROM scan_catalogs
JOIN extract_dataset_ids USING (doc_id, item_pos, portal)
WHERE portal = 'dcat' AND dataset_id IS NOT NULL
