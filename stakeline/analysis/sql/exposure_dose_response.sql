WITH standings AS (
    SELECT *, quality_star - avg(quality_star) FILTER (exposure = 0)
                             OVER (PARTITION BY snapshot_date) AS standing
    FROM measure_period_exposure
    WHERE isfinite(quality_star)
), changes AS (
    SELECT *, standing - avg(standing) FILTER (exposure = 0) OVER (PARTITION BY ccn) AS change
    FROM standings
)
SELECT ceil(4 * financial_days / known_days) / 4 AS exposure_up_to, count(*) AS ratings,
       count(DISTINCT ccn) AS agencies, avg(exposure) AS mean_exposure, avg(change) AS mean_change
FROM changes
WHERE exposure > 0 AND change IS NOT NULL
GROUP BY exposure_up_to
