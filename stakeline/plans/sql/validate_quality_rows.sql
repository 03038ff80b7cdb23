WITH compared AS (
    SELECT *, ccn IS NOT NULL AND row_ord > first_value(row_ord) OVER w AS is_later,
           quality_star IS NOT DISTINCT FROM first_value(quality_star) OVER w
               AND survey_star IS NOT DISTINCT FROM first_value(survey_star) OVER w AS agrees
    FROM typed_quality
    WINDOW w AS (PARTITION BY ccn, snapshot_date ORDER BY row_ord)
), checked AS (
    SELECT row_ord,
           unnest([
               CASE WHEN ccn IS NULL THEN 'no_key' END,
               CASE WHEN NOT regexp_full_match(ccn, '[A-Za-z0-9]{6}') THEN 'odd_key' END,
               CASE WHEN is_later AND agrees THEN 'repeat' WHEN is_later THEN 'conflict' END,
               CASE WHEN quality_star NOT BETWEEN 1 AND 5 OR survey_star NOT BETWEEN 1 AND 5
                    THEN 'out_of_range' END
           ]) AS problem,
           snapshot_date, ccn, ccn IS NULL OR is_later AS is_dropped
    FROM compared
)
SELECT * FROM checked WHERE problem IS NOT NULL
