SELECT * EXCLUDE (row_ord)
FROM typed_quality
WHERE ccn IS NOT NULL
QUALIFY row_ord = min(row_ord) OVER (PARTITION BY ccn, snapshot_date)
