WITH figures AS (
    SELECT [count(DISTINCT ccn), count(DISTINCT snapshot_date), count(*),
            count(DISTINCT ccn) FILTER (owner_count > 0),
            round_even(1e4 * count(*) FILTER (any_financial_owner) / nullif(count(*), 0), 0) / 1e4,
            round_even(1e3 * sum(quality_star) / nullif(count(quality_star), 0), 0) / 1e3,
            count(*) FILTER (became_financially_owned)] AS numbers
    FROM build_panel
)
SELECT CAST(generate_subscripts(numbers, 1) AS INTEGER) AS metric_ord,
       unnest(['agencies', 'snapshots', 'rows', 'agencies_with_owner_data',
               'financially_owned_share', 'mean_quality_star',
               'ownership_transitions_observed']) AS metric,
       unnest(numbers) AS value
FROM figures
