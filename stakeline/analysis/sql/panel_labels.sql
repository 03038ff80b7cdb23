-- The state and declared type of each panel row as grouping labels.
WITH stripped AS (
    SELECT ccn, snapshot_date,
           nullif(upper(regexp_replace(COLUMNS('state|declared_ownership_type'),
                                       '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '')
    FROM conform_quality
)
SELECT ccn, snapshot_date, state AS known_state, coalesce(state, 'UNKNOWN') AS state_label,
       coalesce(kind, 'UNKNOWN') AS type_label
FROM stripped labels(ccn, snapshot_date, state, kind)
