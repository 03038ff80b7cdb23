WITH listed AS (
    SELECT portal, pull_date, title,
           first(dataset_id ORDER BY modified DESC NULLS LAST, doc_id, item_pos) AS id
    FROM scan_catalogs
    JOIN extract_dataset_ids USING (doc_id, item_pos, portal)
    WHERE title <> ''
    GROUP BY ALL
), steps AS (
    SELECT portal, pull_date, lag(pull_date) OVER (PARTITION BY portal ORDER BY pull_date) AS prior
    FROM (SELECT DISTINCT portal, pull_date FROM listed)
    QUALIFY prior IS NOT NULL
), newer AS (
    SELECT portal, pull_date, title, id FROM listed JOIN steps USING (portal, pull_date)
), older AS (
    SELECT s.portal, s.pull_date, title, id
    FROM listed l JOIN steps s ON s.portal = l.portal AND s.prior = l.pull_date
)
SELECT portal, pull_date, title,
       CASE WHEN older.title IS NULL THEN 'added' WHEN newer.title IS NULL THEN 'removed'
            WHEN older.id IS DISTINCT FROM newer.id THEN 'rotated' END AS change_kind,
       older.id AS old_dataset_id, newer.id AS new_dataset_id
FROM newer
FULL JOIN older USING (portal, pull_date, title)
WHERE change_kind IS NOT NULL
