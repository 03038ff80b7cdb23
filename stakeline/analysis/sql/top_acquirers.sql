WITH gains AS (
    SELECT CAST(year(snapshot_date) AS INTEGER) AS calendar_year, owner_id,
           count(DISTINCT ccn) AS agencies_gained, min(snapshot_date) AS first_gain_date
    FROM owner_holdings
    WHERE is_financial AND NOT stayed AND previous_date IS NOT NULL
    GROUP BY ALL
)
SELECT calendar_year,
       CAST(row_number() OVER (PARTITION BY calendar_year ORDER BY agencies_gained DESC, owner_id)
            AS INTEGER) AS acquirer_rank,
       owner_id, agencies_gained, first_gain_date
FROM gains
QUALIFY acquirer_rank <= 10
