-- The day of every text in a date column that is a real calendar date.
WITH written AS (
    SELECT association_date_owner AS raw_date FROM owner_snapshots
    UNION SELECT period_start FROM measure_periods
    UNION SELECT period_end FROM measure_periods
), parsed AS (
    SELECT raw_date,
           regexp_replace(raw_date, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text,
           CAST(try_strptime(text, ['%Y-%m-%d', '%m/%d/%Y']) AS DATE) AS day
    FROM written
)
SELECT raw_date, day
FROM parsed
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}') AND year(day) > 0
