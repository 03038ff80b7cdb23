WITH releases AS (
    SELECT source_key, snapshot_date, count(*) AS row_count FROM archive_rows GROUP BY ALL
), headers AS (
    SELECT source_key, snapshot_date, list(DISTINCT column_name ORDER BY column_name) AS names,
           string_agg(DISTINCT column_name, ',' ORDER BY column_name) FILTER (collides) AS colliding
    FROM normalize_headers
    GROUP BY ALL
), unbound AS (
    SELECT source_key, snapshot_date, string_agg(field_name, ',' ORDER BY field_name) AS missing
    FROM select_by_alias
    WHERE is_required AND bound_column IS NULL
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(names, []) AS newer,
           lag(coalesce(names, [])) OVER (PARTITION BY source_key ORDER BY snapshot_date) AS older
    FROM releases
    LEFT JOIN headers USING (source_key, snapshot_date)
    LEFT JOIN unbound USING (source_key, snapshot_date)
)
SELECT source_key, snapshot_date, row_count,
       CASE WHEN older IS NOT NULL
            THEN array_to_string(list_filter(newer, lambda n: NOT list_contains(older, n)), ',')
       END AS added_columns,
       array_to_string(list_filter(older, lambda n: NOT list_contains(newer, n)), ',')
           AS removed_columns,
       coalesce(missing, '') AS missing_fields, coalesce(colliding, '') AS colliding_columns,
       missing IS NULL AND colliding IS NULL AS is_usable
FROM compared
