SELECT owner_id, snapshot_date, count(*) AS agencies, count(majority_pct) AS majority_agencies,
       bool_or(is_financial) AS is_financial, count(DISTINCT known_state) AS states,
       count(quality_star) AS rated_agencies, avg(quality_star) AS mean_quality_star
FROM owner_holdings
LEFT JOIN conform_quality USING (ccn, snapshot_date)
LEFT JOIN panel_labels USING (ccn, snapshot_date)
GROUP BY owner_id, snapshot_date
