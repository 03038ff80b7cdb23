SELECT r.source_key, r.snapshot_date, field_name,
       first(column_name ORDER BY list_position(aliases, column_name)) AS bound_column, is_required
FROM (SELECT DISTINCT source_key, snapshot_date FROM archive_rows) r
JOIN field_aliases USING (source_key)
LEFT JOIN normalize_headers h
    ON h.source_key = r.source_key AND h.snapshot_date = r.snapshot_date
    AND list_contains(aliases, column_name)
GROUP BY ALL
