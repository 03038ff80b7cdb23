-- Each owner's latest decided review.
SELECT associate_id_owner AS owner_id,
       first(is_financial ORDER BY reviewed_on DESC, review_id DESC) AS reviewed_label
FROM owner_reviews
WHERE is_financial IS NOT NULL
GROUP BY ALL
