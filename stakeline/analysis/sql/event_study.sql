SELECT outcome, relative_wave, count(*) AS agencies, avg(change) AS mean_change,
       stddev_samp(change) / sqrt(count(*)) AS std_error,
       count(*) FILTER (change < 0) / count(*) AS declined_share
FROM (
    SELECT relative_wave, unnest(['quality_star', 'survey_star']) AS outcome,
           unnest([quality_change, survey_change]) AS change
    FROM transition_outcomes
)
WHERE change IS NOT NULL
GROUP BY ALL
