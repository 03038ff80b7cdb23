WITH grouped AS (
    SELECT *,
           avg(CAST(quality_star IS NULL AS DOUBLE)) OVER (PARTITION BY snapshot_date) AS overall,
           CASE WHEN owner_count = 0 THEN 'no_roster' WHEN any_financial_owner THEN 'financial'
                ELSE 'other' END AS ownership_group
    FROM build_panel
)
SELECT snapshot_date, ownership_group, count(*) AS agencies,
       count(*) - count(quality_star) AS quality_suppressed,
       count(*) - count(survey_star) AS survey_suppressed,
       count(*) - count(coalesce(quality_star, survey_star)) AS both_suppressed,
       count(prev_quality_star) FILTER (quality_star IS NULL) AS newly_suppressed,
       quality_suppressed / agencies AS quality_suppressed_share,
       quality_suppressed_share / nullif(overall, 0) AS relative_rate
FROM grouped
GROUP BY snapshot_date, ownership_group, overall
