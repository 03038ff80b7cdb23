SELECT conform_quality.*, ifnull(owner_count, 0) AS owner_count,
       ifnull(financial_owner_count, 0) AS financial_owner_count,
       any_financial_owner IS TRUE AS any_financial_owner, max_owner_pct
FROM conform_quality
LEFT JOIN ownership_features_as_of USING (ccn, snapshot_date)
