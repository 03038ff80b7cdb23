SELECT b.ccn, b.snapshot_date, s.snapshot_date AS previous_date, s.owner_id AS seller_id,
       b.owner_id AS buyer_id, b.majority_pct AS buyer_pct, s.is_financial AS seller_financial,
       b.is_financial AS buyer_financial
FROM agency_controllers b
ASOF JOIN agency_controllers s ON b.ccn = s.ccn AND b.snapshot_date > s.snapshot_date
WHERE b.owner_id <> s.owner_id
