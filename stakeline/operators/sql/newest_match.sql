SELECT pull_date, source_key, doc_id, item_pos, title, dataset_id
FROM match_titles
JOIN extract_dataset_ids USING (doc_id, item_pos)
WHERE match_rank = 1
