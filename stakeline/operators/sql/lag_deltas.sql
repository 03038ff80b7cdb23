SELECT n.ccn, n.snapshot_date, n.quality_star, n.survey_star,
       p.quality_star AS prev_quality_star, n.quality_star - p.quality_star AS quality_star_delta,
       p.survey_star AS prev_survey_star, n.survey_star - p.survey_star AS survey_star_delta
FROM conform_quality n
ASOF LEFT JOIN conform_quality p ON n.ccn = p.ccn AND n.snapshot_date > p.snapshot_date
