SELECT source_key, snapshot_date, column_name, row_count, count(raw_value) AS filled_count,
       count(DISTINCT raw_value) AS distinct_count,
       CAST(coalesce(sum(length(raw_value)), 0) AS BIGINT) AS total_chars
FROM pulled_fields
JOIN pull_snapshots USING (source_key, snapshot_date)
WHERE status = 'written'
GROUP BY ALL
