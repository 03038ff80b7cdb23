SELECT row_ord, ccn, snapshot_date, bridge_date, enrollment_id, owner_id, pct, is_financial
FROM conform_owners
JOIN pair_snapshots USING (snapshot_date)
JOIN distinct_bridge USING (bridge_date, enrollment_id)
