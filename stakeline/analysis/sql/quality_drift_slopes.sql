SELECT ccn, count(*) AS rated_snapshots, min(snapshot_date) AS first_date,
       max(snapshot_date) AS last_date, avg(quality_star) AS mean_star,
       stddev_samp(quality_star) AS star_stddev,
       regr_slope(quality_star, (snapshot_date - DATE '1970-01-01') / 365.25) AS slope_per_year
FROM conform_quality
WHERE isfinite(quality_star)
GROUP BY ccn
HAVING count(*) >= 3
