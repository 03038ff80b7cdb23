WITH grid AS (
    SELECT ccn, snapshot_date, quality_star,
           CASE WHEN q.ccn IS NOT NULL THEN 'observed' WHEN snapshot_date < opened THEN 'before'
                WHEN snapshot_date > closed THEN 'after' ELSE 'gap' END AS presence
    FROM (SELECT ccn, min(snapshot_date) AS opened, max(snapshot_date) AS closed
          FROM conform_quality GROUP BY ccn)
    JOIN (SELECT DISTINCT snapshot_date FROM conform_quality) ON true
    LEFT JOIN conform_quality q USING (ccn, snapshot_date)
)
SELECT g.ccn, g.snapshot_date, presence, g.quality_star,
       CASE WHEN presence <> 'after' THEN r.quality_star END AS carried_star,
       CASE WHEN presence <> 'after' THEN CAST(g.snapshot_date - r.snapshot_date AS INTEGER) END
           AS carried_age_days
FROM grid g
ASOF LEFT JOIN (SELECT * FROM conform_quality WHERE quality_star IS NOT NULL) r
    ON g.ccn = r.ccn AND g.snapshot_date >= r.snapshot_date
