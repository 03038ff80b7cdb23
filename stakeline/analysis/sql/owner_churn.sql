SELECT ccn, snapshot_date, previous_date, count(*) FILTER (NOT stayed) AS owners_joined,
       size_before - count(*) FILTER (stayed) AS owners_left,
       count(*) FILTER (stayed) AS owners_stayed,
       count(*) FILTER (is_financial AND NOT stayed) AS financial_joined,
       (owners_joined + owners_left) / (owners_joined + owners_left + owners_stayed) AS churn_rate
FROM owner_holdings
WHERE previous_date IS NOT NULL
GROUP BY ccn, snapshot_date, previous_date, size_before
