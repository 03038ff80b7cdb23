WITH changes AS (
    SELECT b.*, later.quality_star - b.quality_star AS change
    FROM panel_waves b
    LEFT JOIN panel_waves later ON later.ccn = b.ccn AND later.wave = b.wave + 5
)
SELECT t.ccn, t.event_date, t.quality_star AS baseline_star, t.change AS own_change,
       count(c.change) AS control_agencies, avg(c.change) AS control_change,
       t.change - avg(c.change) AS effect
FROM changes t
LEFT JOIN changes c
    ON c.is_control AND c.wave = t.wave AND c.quality_star = t.quality_star
    AND c.state IS NOT DISTINCT FROM t.state
    AND c.declared_ownership_type IS NOT DISTINCT FROM t.declared_ownership_type
WHERE t.wave = t.event_wave - 1 AND t.quality_star IS NOT NULL
GROUP BY t.ccn, t.event_date, t.quality_star, t.change
