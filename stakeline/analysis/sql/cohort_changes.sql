-- Each change since a cohort's base date, of the cohort's members and of all controls.
WITH stars AS (
    SELECT ccn, snapshot_date, wave, is_control, event_wave,
           unnest(['quality_star', 'survey_star']) AS outcome,
           unnest([quality_star, survey_star]) AS star
    FROM panel_waves
)
SELECT outcome, ccn, c.event_date, s.snapshot_date, s.wave - c.event_wave AS relative_wave,
       s.is_control, s.star - b.star AS change
FROM (SELECT DISTINCT event_date, event_wave FROM panel_waves) c
JOIN stars b ON b.wave = c.event_wave - 1 AND (b.is_control OR b.event_wave = c.event_wave)
JOIN stars s USING (ccn, outcome)
WHERE s.wave <> b.wave AND change IS NOT NULL
