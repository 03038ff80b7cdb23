WITH invested AS (
    SELECT ccn, snapshot_date, owner_id, count(DISTINCT ccn) OVER (PARTITION BY owner_id) AS reach
    FROM owner_holdings
    WHERE is_financial
)
SELECT a.owner_id AS owner_a, b.owner_id AS owner_b, count(DISTINCT ccn) AS shared_agencies,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(DISTINCT ccn) / min(least(a.reach, b.reach)) AS overlap
FROM invested a
JOIN invested b USING (ccn, snapshot_date)
WHERE a.owner_id < b.owner_id
GROUP BY ALL
