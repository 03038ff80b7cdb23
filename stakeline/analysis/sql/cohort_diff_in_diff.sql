SELECT outcome, event_date, snapshot_date, count(*) FILTER (NOT is_control) AS treated_agencies,
       count(*) FILTER (is_control) AS control_agencies,
       avg(change) FILTER (NOT is_control) AS treated_change,
       avg(change) FILTER (is_control) AS control_change,
       treated_change - control_change AS effect
FROM cohort_changes
GROUP BY outcome, event_date, snapshot_date
HAVING treated_agencies > 0
