SELECT ccn, snapshot_date, b.bridge_date,
       count(DISTINCT owner_id) + CAST(bool_or(owner_id IS NULL) AS BIGINT) AS owner_count,
       count(*) FILTER (is_financial) AS financial_owner_count,
       bool_or(is_financial) AS any_financial_owner,
       max(pct) AS max_owner_pct
FROM conform_owners o
JOIN pair_snapshots p USING (snapshot_date)
JOIN distinct_bridge b ON b.bridge_date = p.known_bridge_date AND b.enrollment_id = o.enrollment_id
GROUP BY ALL
