WITH deals AS (
    SELECT owner_id, event_date, CASE WHEN isfinite(effect) THEN effect END AS effect
    FROM matched_controls m
    JOIN owner_holdings h ON h.ccn = m.ccn AND h.snapshot_date = m.event_date AND h.is_financial
)
SELECT owner_id, count(*) AS acquisitions, max(event_date) AS latest_event_date,
       count(effect) AS measured, avg(effect) AS mean_effect,
       stddev_samp(effect) / sqrt(measured) AS std_error
FROM deals
GROUP BY owner_id
