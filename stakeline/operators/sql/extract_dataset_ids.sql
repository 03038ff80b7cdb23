WITH entries AS (
    SELECT doc_id, item_pos, portal, unnest(json_extract(item, '$.distribution[*]')) AS entry,
           generate_subscripts(json_extract(item, '$.distribution[*]'), 1) AS place
    FROM catalog_items
), pdc AS (
    SELECT doc_id, item_pos, place,
           CASE WHEN CAST(entry -> 'identifier' AS VARCHAR) NOT IN ('null', '""', '[]', '{}')
                THEN entry -> 'identifier' ELSE entry -> '$."%Ref:downloadURL"' END AS target,
           CASE WHEN json_type(target) = 'VARCHAR' THEN target ->> '$'
                WHEN json_type(target, '$[0].identifier') = 'VARCHAR'
                THEN target ->> '$[0].identifier' END AS id
    FROM entries
    WHERE portal = 'pdc' AND (json_type(target) = 'VARCHAR' OR json_array_length(target) > 0)
), dcat AS (
    SELECT doc_id, item_pos, 2 * place + turn AS step,
           regexp_extract(json_extract_string(entry, field),
                          '(?i)/dataset/([0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})', 1) AS id
    FROM entries, (VALUES (0, '$.accessURL'), (1, '$.downloadURL')) urls(turn, field)
    WHERE portal = 'dcat' AND json_type(entry, field) = 'VARCHAR' AND id <> ''
), found AS (
    SELECT doc_id, item_pos, place, id FROM pdc UNION ALL SELECT * FROM dcat
)
SELECT doc_id, item_pos, portal, first(id ORDER BY place) AS dataset_id
FROM catalog_items
LEFT JOIN found USING (doc_id, item_pos)
GROUP BY ALL
