SELECT any_financial_owner, prev_quality_star AS from_star, quality_star AS to_star,
       count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY any_financial_owner, prev_quality_star)
           AS probability
FROM build_panel
WHERE owner_count > 0 AND prev_quality_star IS NOT NULL AND quality_star IS NOT NULL
GROUP BY any_financial_owner, prev_quality_star, quality_star
