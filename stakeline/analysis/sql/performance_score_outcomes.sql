WITH scores AS (
    SELECT s.ccn, performance_year,
           first(number ORDER BY published_on DESC NULLS LAST, score_id DESC) AS score
    FROM performance_scores p
    JOIN identifier_spellings s ON s.raw_ccn = p.ccn
    LEFT JOIN number_spellings ON raw_value = total_performance_score
    WHERE performance_year IS NOT NULL
    GROUP BY ALL
), years AS (
    SELECT ccn, CAST(year(snapshot_date) AS INTEGER) AS performance_year,
           last(any_financial_owner ORDER BY snapshot_date) FILTER (owner_count > 0) AS flag,
           avg(quality_star) AS mean_quality_star
    FROM build_panel
    GROUP BY ALL
)
SELECT s.ccn, s.performance_year, s.score, s.score - b.score AS score_change,
       flag AS any_financial_owner, mean_quality_star
FROM scores s
LEFT JOIN years USING (ccn, performance_year)
LEFT JOIN scores b ON b.ccn = s.ccn AND b.performance_year = s.performance_year - 1
