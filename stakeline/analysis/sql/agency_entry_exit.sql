WITH moves AS (
    SELECT ccn, snapshot_date, presence,
           lag(presence, 1, 'before') OVER (PARTITION BY ccn ORDER BY snapshot_date) AS was
    FROM balanced_panel
), endings AS (
    SELECT ccn, last(any_financial_owner ORDER BY snapshot_date) AS ended_financial
    FROM build_panel
    WHERE owner_count > 0
    GROUP BY ccn
)
SELECT snapshot_date, count(*) FILTER (presence = 'observed') AS agencies,
       count(*) FILTER (presence = 'observed' AND was = 'before') AS entered,
       count(*) FILTER (presence = 'observed' AND was = 'gap') AS returned,
       count(*) FILTER (presence = 'gap' AND was = 'observed') AS lapsed,
       count(*) FILTER (presence = 'after' AND was = 'observed') AS exited,
       count(*) FILTER (presence = 'after' AND was = 'observed' AND ended_financial)
           AS exited_financial
FROM moves
LEFT JOIN endings USING (ccn)
GROUP BY snapshot_date
