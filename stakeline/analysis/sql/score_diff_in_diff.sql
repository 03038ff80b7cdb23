WITH paths AS (
    SELECT s.performance_year,
           CASE WHEN b.any_financial_owner AND s.any_financial_owner THEN 'held'
                WHEN b.any_financial_owner THEN 'divested'
                WHEN s.any_financial_owner THEN 'acquired'
                ELSE 'independent' END AS ownership_path,
           count(*) AS agencies, avg(s.score_change) AS mean_change,
           var_samp(s.score_change) / count(*) AS variance
    FROM performance_score_outcomes s
    JOIN performance_score_outcomes b
        ON b.ccn = s.ccn AND b.performance_year = s.performance_year - 1
    WHERE isfinite(s.score_change)
        AND s.any_financial_owner IS NOT NULL AND b.any_financial_owner IS NOT NULL
    GROUP BY ALL
)
SELECT p.* EXCLUDE (variance), p.mean_change - c.mean_change AS effect,
       sqrt(p.variance + c.variance) AS std_error
FROM paths p
LEFT JOIN paths c ON c.performance_year = p.performance_year
    AND c.ownership_path = 'independent' AND p.ownership_path <> 'independent'
