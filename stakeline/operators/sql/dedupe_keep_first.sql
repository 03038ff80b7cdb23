SELECT ccn, t.snapshot_date, min(row_ord) AS row_ord, arg_min(loaded_at, row_ord) AS loaded_at
FROM typed_quality t
JOIN quality_snapshots USING (row_ord)
WHERE ccn IS NOT NULL
GROUP BY ALL
