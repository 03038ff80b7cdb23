WITH periods AS (
    SELECT snapshot_date, measure_code, s.day AS period_start, e.day AS period_end
    FROM measure_periods m
    JOIN date_spellings s ON s.raw_date = m.period_start
    JOIN date_spellings e ON e.raw_date = m.period_end
    WHERE s.day <= e.day
    QUALIFY 1 = row_number()
        OVER (PARTITION BY snapshot_date, measure_code ORDER BY e.day DESC, s.day DESC)
)
SELECT *, CAST(snapshot_date - period_end AS INTEGER) AS lag_days
FROM (
    SELECT ccn, snapshot_date, unnest(['quality_star', 'survey_star']) AS measure_code,
           unnest([quality_star, survey_star]) AS rating
    FROM conform_quality
)
LEFT JOIN periods USING (snapshot_date, measure_code)
