SELECT ccn, snapshot_date,
       count(DISTINCT owner_id) + CAST(bool_or(owner_id IS NULL) AS BIGINT) AS owner_count,
       count(*) FILTER (is_financial) AS financial_owner_count,
       bool_or(is_financial) AS any_financial_owner,
       max(pct) AS max_owner_pct
FROM bridge_owners
GROUP BY ALL
