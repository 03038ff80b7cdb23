SELECT source_key, snapshot_date, stored_rows AS row_count FROM stored_snapshots
