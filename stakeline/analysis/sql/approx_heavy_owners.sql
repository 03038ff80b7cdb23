SELECT associate_id_owner AS owner_id, count(*) AS approx_rows,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM owner_snapshots
WHERE associate_id_owner IS NOT NULL
GROUP BY associate_id_owner
QUALIFY 1000 * approx_rows >= total_rows
