-- Every object in a readable catalog document, still as JSON.
WITH arrays AS (
    SELECT doc_id, portal, pull_date, TRY_CAST(body AS JSON) AS doc,
           CASE portal WHEN 'pdc' THEN json_extract(doc, '$[*]')
                       WHEN 'dcat' THEN json_extract(doc, '$.dataset[*]') END AS items
    FROM catalog_docs
), elements AS (
    SELECT doc_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_pos, portal,
           pull_date, unnest(items) AS item
    FROM arrays
)
SELECT * FROM elements WHERE json_type(item) = 'OBJECT'
