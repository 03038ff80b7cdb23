WITH exits AS (
    SELECT p.ccn, min(p.wave) AS exit_wave
    FROM panel_waves p
    JOIN panel_waves b ON b.ccn = p.ccn AND b.wave < p.wave AND b.any_financial_owner
    WHERE p.owner_count > 0 AND NOT p.any_financial_owner
    GROUP BY p.ccn
), changes AS (
    SELECT p.wave - exit_wave AS relative_wave, unnest(['quality_star', 'survey_star']) AS outcome,
           unnest([p.quality_star - b.quality_star, p.survey_star - b.survey_star]) AS change
    FROM panel_waves p
    JOIN exits USING (ccn)
    JOIN panel_waves b ON b.ccn = p.ccn AND b.wave = exit_wave - 1
)
SELECT outcome, relative_wave, count(*) AS agencies, avg(change) AS mean_change,
       stddev_samp(change) / sqrt(count(*)) AS std_error,
       count(*) FILTER (change < 0) / count(*) AS declined_share
FROM changes
WHERE change IS NOT NULL
GROUP BY ALL
