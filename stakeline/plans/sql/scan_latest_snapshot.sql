SELECT * EXCLUDE (loaded_at)
FROM owner_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM owner_snapshots)
