-- The holding of each agency's majority owner on each date that has one.
SELECT ccn, snapshot_date, owner_id, majority_pct, is_financial
FROM owner_holdings
WHERE majority_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ccn, snapshot_date ORDER BY majority_pct DESC, owner_id) = 1
