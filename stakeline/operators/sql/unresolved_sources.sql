SELECT pull_date, source_key, is_required, reason, matched_title,
       is_required OR reason = 'bad_portal' AS stops_run
FROM source_outcomes
WHERE reason IS NOT NULL
