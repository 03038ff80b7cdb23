WITH cells AS (
    SELECT row_ord, source_key, snapshot_date, unnest(cells, recursive := true),
           generate_subscripts(cells, 1) AS place
    FROM archive_rows
    JOIN schema_drift_report USING (source_key, snapshot_date)
    WHERE source_key = 'hha_quality' AND is_usable
), bound AS (
    SELECT row_ord, snapshot_date, field_name, first(raw_value ORDER BY place) AS raw_value
    FROM cells
    JOIN normalize_headers USING (source_key, snapshot_date, raw_header)
    JOIN select_by_alias USING (source_key, snapshot_date)
    WHERE column_name = bound_column
    GROUP BY ALL
), typed AS (
    SELECT *, upper(regexp_replace(raw_value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS text,
           regexp_replace(text, '\.0$', '') AS bare,
           TRY_CAST(regexp_extract(replace(text, ',', ''),
               '^\s*([+-]?((\d+\.?\d*|\.\d+)(E[+-]?\d+)?|INF|INFINITY))\s*$', 1
           ) AS DOUBLE) AS number
    FROM bound
), archived AS (
    SELECT row_ord,
           max(regexp_extract(bare, '^[+-]?') || repeat('0', 6 - length(bare))
               || regexp_replace(bare, '^[+-]', ''))
               FILTER (field_name = 'ccn' AND text NOT IN ('', 'NA', 'NAN', 'NONE')) AS ccn,
           snapshot_date,
           max(raw_value) FILTER (field_name = 'provider_name') AS provider_name,
           max(raw_value) FILTER (field_name = 'state') AS state,
           max(number) FILTER (field_name = 'quality_star') AS quality_star,
           max(number) FILTER (field_name = 'survey_star') AS survey_star,
           max(raw_value) FILTER (field_name = 'declared_ownership_type') AS declared_ownership_type
    FROM typed
    GROUP BY row_ord, snapshot_date
)
SELECT 'archive' AS origin, * EXCLUDE (row_ord)
FROM archived
WHERE ccn IS NOT NULL
QUALIFY row_ord = min(row_ord) OVER (PARTITION BY ccn, snapshot_date)
UNION ALL SELECT 'store', * FROM conform_quality
