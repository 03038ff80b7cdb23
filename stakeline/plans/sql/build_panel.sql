WITH levels AS (
    SELECT conform_quality.*, ifnull(owner_count, 0) AS owner_count,
           ifnull(financial_owner_count, 0) AS financial_owner_count,
           any_financial_owner IS TRUE AS any_financial_owner, max_owner_pct
    FROM conform_quality
    LEFT JOIN ownership_features USING (ccn, snapshot_date)
)
SELECT newer.*,
       older.quality_star AS prev_quality_star,
       newer.quality_star - older.quality_star AS quality_star_delta,
       older.owner_count AS prev_owner_count,
       newer.owner_count - older.owner_count AS owner_count_delta,
       (newer.any_financial_owner > older.any_financial_owner) IS TRUE AS became_financially_owned
FROM levels newer
ASOF LEFT JOIN levels older ON newer.ccn = older.ccn AND newer.snapshot_date > older.snapshot_date
