SELECT ccn, snapshot_date,
       lag(snapshot_date) OVER (PARTITION BY ccn ORDER BY snapshot_date) AS previous_date,
       prev_owner_count, financial_owner_count, quality_star_delta
FROM build_panel
QUALIFY became_financially_owned
