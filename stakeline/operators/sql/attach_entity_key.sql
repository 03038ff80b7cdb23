SELECT score_id, s.ccn, performance_year, total_performance_score, published_on
FROM performance_scores p
JOIN identifier_spellings s ON s.raw_ccn = p.ccn
