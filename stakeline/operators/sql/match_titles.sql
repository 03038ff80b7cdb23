SELECT pull_date, source_key, doc_id, item_pos, title, modified,
       row_number() OVER (w ORDER BY modified DESC NULLS LAST, doc_id, item_pos) AS match_rank,
       count(*) OVER w AS match_count
FROM scan_catalogs
JOIN source_registry USING (portal)
WHERE contains(lower(title), lower(title_match))
WINDOW w AS (PARTITION BY pull_date, source_key)
