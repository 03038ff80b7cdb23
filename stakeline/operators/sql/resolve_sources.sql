SELECT pull_date, source_key, portal, dataset_id, matched_title, modified
FROM source_outcomes
WHERE reason IS NULL AND pull_date NOT IN (SELECT pull_date FROM unresolved_sources WHERE stops_run)
