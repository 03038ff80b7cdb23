WITH rostered AS (
    SELECT *, row_number() OVER w = 1 AS is_first, lead(snapshot_date) OVER w AS next_date,
           count(*) FILTER (NOT any_financial_owner) OVER w AS breaks
    FROM build_panel
    WHERE owner_count > 0
    WINDOW w AS (PARTITION BY ccn ORDER BY snapshot_date)
)
SELECT ccn, CAST(row_number() OVER (PARTITION BY ccn ORDER BY breaks) AS INTEGER) AS spell_number,
       min(snapshot_date) AS start_date, max(snapshot_date) AS last_date,
       last(next_date ORDER BY snapshot_date) AS ended_on, count(*) AS snapshot_count,
       bool_or(is_first) AS start_unseen, first(quality_star ORDER BY snapshot_date) AS first_star,
       last(quality_star ORDER BY snapshot_date) AS last_star
FROM rostered
WHERE any_financial_owner
GROUP BY ccn, breaks
