SELECT doc_id, item_pos, portal, pull_date,
       CASE WHEN json_type(item, '$.title') = 'VARCHAR' THEN item ->> 'title' ELSE '' END AS title,
       CASE WHEN json_type(item, '$.modified') = 'VARCHAR' THEN item ->> 'modified' END AS modified,
       CAST(coalesce(json_array_length(item, '$.distribution'), 0) AS INTEGER) AS distribution_count
FROM catalog_items
