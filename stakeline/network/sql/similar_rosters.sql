SELECT snapshot_date, a.ccn AS ccn_a, b.ccn AS ccn_b, count(*) AS shared_owners,
       count(*) / (a.roster_size + b.roster_size - count(*)) AS similarity
FROM owner_holdings a
JOIN owner_holdings b USING (snapshot_date, owner_id)
WHERE a.ccn < b.ccn AND a.roster_size >= 3 AND b.roster_size >= 3
GROUP BY snapshot_date, a.ccn, b.ccn, a.roster_size, b.roster_size
HAVING similarity >= 0.5
