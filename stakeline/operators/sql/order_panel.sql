SELECT * FROM build_panel ORDER BY ccn, snapshot_date
