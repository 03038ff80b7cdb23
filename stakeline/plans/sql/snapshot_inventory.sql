SELECT source_key, count(snapshot_date) AS snapshot_count, max(snapshot_date) AS latest_date,
       CAST(coalesce(sum(stored_rows), 0) AS BIGINT) AS row_count
FROM (SELECT unnest(['hha_quality', 'hha_owners', 'hha_enrollments']) AS source_key)
LEFT JOIN stored_snapshots USING (source_key)
GROUP BY ALL
