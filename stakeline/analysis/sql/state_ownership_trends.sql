SELECT snapshot_date,
       CASE grouping(state_label, type_label)
           WHEN 0 THEN 'state_type' WHEN 1 THEN 'state' ELSE 'national' END AS grain,
       coalesce(state_label, 'ALL') AS state, coalesce(type_label, 'ALL') AS declared_type,
       count(*) AS agencies, count(*) FILTER (owner_count > 0) AS with_roster,
       count(*) FILTER (any_financial_owner) AS financially_owned,
       count(*) FILTER (became_financially_owned) AS transitions,
       financially_owned / agencies AS financial_share,
       avg(quality_star) AS mean_quality_star, avg(survey_star) AS mean_survey_star
FROM build_panel
JOIN panel_labels USING (ccn, snapshot_date)
GROUP BY snapshot_date, ROLLUP (state_label, type_label)
