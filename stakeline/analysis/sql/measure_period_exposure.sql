WITH days AS (
    SELECT ccn, snapshot_date, rating,
           CAST(unnest(generate_series(period_start, period_end, INTERVAL 1 DAY)) AS DATE) AS day
    FROM align_measure_periods
    WHERE measure_code = 'quality_star'
)
SELECT d.ccn, d.snapshot_date, rating AS quality_star, CAST(count(*) AS INTEGER) AS period_days,
       CAST(count(any_financial_owner) AS INTEGER) AS known_days,
       CAST(count(*) FILTER (any_financial_owner) AS INTEGER) AS financial_days,
       financial_days / nullif(known_days, 0) AS exposure
FROM days d
ASOF LEFT JOIN (SELECT * FROM build_panel WHERE owner_count > 0) p
    ON d.ccn = p.ccn AND d.day >= p.snapshot_date
GROUP BY d.ccn, d.snapshot_date, rating
