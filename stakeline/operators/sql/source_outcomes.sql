-- What became of every source on every catalog date.
SELECT pull_date, source_key, r.portal, title_match, dataset_id, title AS matched_title, modified,
       r.is_required IS NOT FALSE AS is_required,
       CASE WHEN r.portal NOT IN ('pdc', 'dcat') THEN 'bad_portal'
            WHEN title IS NULL THEN 'no_match' WHEN dataset_id IS NULL THEN 'no_id' END AS reason
FROM source_registry r
JOIN (SELECT DISTINCT pull_date FROM catalog_docs) ON true
LEFT JOIN (SELECT * FROM match_titles WHERE match_rank = 1) USING (pull_date, source_key)
LEFT JOIN extract_dataset_ids USING (doc_id, item_pos)
