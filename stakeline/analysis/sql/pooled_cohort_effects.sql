WITH finite AS (
    SELECT * FROM cohort_changes WHERE isfinite(change)
), cells AS (
    SELECT outcome, relative_wave, event_date, count(*) FILTER (NOT is_control) AS members,
           count(*) FILTER (is_control) AS controls,
           avg(change) FILTER (NOT is_control) AS member_mean,
           avg(change) FILTER (is_control) AS control_mean
    FROM finite
    GROUP BY ALL
    HAVING members > 0 AND controls > 0
), pooled AS (
    SELECT outcome, relative_wave, count(*) AS cohorts, CAST(sum(members) AS BIGINT) AS agencies,
           sum(members * (member_mean - control_mean)) / agencies AS effect
    FROM cells
    GROUP BY outcome, relative_wave
), influences AS (
    SELECT outcome, relative_wave, cohorts, agencies, effect, ccn,
           sum(CASE WHEN is_control THEN (control_mean - change) * members / controls
                    ELSE change - control_mean - effect END / agencies) AS influence
    FROM finite
    JOIN cells USING (outcome, relative_wave, event_date)
    JOIN pooled USING (outcome, relative_wave)
    GROUP BY ALL
)
SELECT outcome, relative_wave, cohorts, agencies, effect, sqrt(sum(influence ^ 2)) AS std_error
FROM influences
GROUP BY ALL
