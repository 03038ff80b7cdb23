SELECT p.ccn, p.snapshot_date, p.event_date, p.wave - p.event_wave AS relative_wave, p.quality_star,
       p.survey_star, p.quality_star - b.quality_star AS quality_change,
       p.survey_star - b.survey_star AS survey_change
FROM panel_waves p
LEFT JOIN panel_waves b ON b.ccn = p.ccn AND b.wave = p.event_wave - 1
WHERE p.event_date IS NOT NULL
