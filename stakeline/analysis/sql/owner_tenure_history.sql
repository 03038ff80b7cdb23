WITH runs AS (
    SELECT *, roster_number - row_number()
               OVER (PARTITION BY ccn, owner_id, pct, is_financial ORDER BY snapshot_date) AS run
    FROM owner_holdings
)
SELECT ccn, owner_id, min(snapshot_date) AS valid_from,
       last(next_date ORDER BY snapshot_date) AS valid_to, pct, is_financial
FROM runs
GROUP BY ccn, owner_id, pct, is_financial, run
