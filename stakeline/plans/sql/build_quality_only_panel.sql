SELECT * REPLACE (
    0 * owner_count AS owner_count, 0 * owner_count AS financial_owner_count,
    false AS any_financial_owner, CAST(NULL AS DOUBLE) AS max_owner_pct,
    0 * prev_owner_count AS prev_owner_count, 0 * prev_owner_count AS owner_count_delta,
    false AS became_financially_owned)
FROM build_panel
