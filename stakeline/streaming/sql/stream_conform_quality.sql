SELECT *
FROM conform_quality
JOIN (SELECT ccn, snapshot_date, min(row_ord) AS row_ord FROM typed_quality GROUP BY ALL)
    USING (ccn, snapshot_date)
