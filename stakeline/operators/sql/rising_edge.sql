SELECT ccn, snapshot_date, any_financial_owner,
       (any_financial_owner > lag(any_financial_owner) OVER w) IS TRUE AS gained_financial_owner,
       (any_financial_owner < lag(any_financial_owner) OVER w) IS TRUE AS lost_financial_owner
FROM build_panel
WHERE owner_count > 0
WINDOW w AS (PARTITION BY ccn ORDER BY snapshot_date)
