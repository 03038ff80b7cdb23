SELECT ccn, snapshot_date, provider_name, state, quality_star, quality_star_delta, owner_count,
       owner_count_delta, prev_owner_count = 0 AS after_missing_roster,
       EXISTS (
           SELECT 1 FROM build_panel e
           WHERE e.ccn = p.ccn AND e.snapshot_date < p.snapshot_date AND e.any_financial_owner
       ) AS was_flagged_before
FROM build_panel p
WHERE became_financially_owned
