WITH agencies AS (
    SELECT first(type_label ORDER BY snapshot_date) AS declared_type,
           bool_or(any_financial_owner) AS is_acquired,
           CAST(coalesce(min(snapshot_date) FILTER (any_financial_owner), max(snapshot_date))
                - min(snapshot_date) AS INTEGER) AS duration_days
    FROM build_panel
    JOIN panel_labels USING (ccn, snapshot_date)
    WHERE owner_count > 0
    GROUP BY ccn
    HAVING NOT first(any_financial_owner ORDER BY snapshot_date)
), steps AS (
    SELECT declared_type, duration_days,
           CAST(sum(count(*)) OVER (PARTITION BY declared_type ORDER BY duration_days DESC)
                AS BIGINT) AS at_risk,
           count(*) FILTER (is_acquired) AS acquired, count(*) FILTER (NOT is_acquired) AS censored
    FROM agencies
    GROUP BY declared_type, duration_days
)
SELECT *, product(1 - acquired / at_risk) OVER (PARTITION BY declared_type ORDER BY duration_days)
           AS survival
FROM steps
