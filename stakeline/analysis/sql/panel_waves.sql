-- The panel with each row's wave, and each agency's event or role as a control.
WITH waves AS (
    SELECT *, CAST(dense_rank() OVER (ORDER BY snapshot_date) AS INTEGER) AS wave FROM build_panel
), firsts AS (
    SELECT ccn, min(wave) FILTER (owner_count > 0) AS first_roster,
           min(wave) FILTER (any_financial_owner) AS first_financial,
           min(snapshot_date) FILTER (any_financial_owner) AS financial_since
    FROM waves
    GROUP BY ccn
)
SELECT waves.*, first_roster IS NOT NULL AND first_financial IS NULL AS is_control,
       CASE WHEN first_roster < first_financial THEN first_financial END AS event_wave,
       CASE WHEN first_roster < first_financial THEN financial_since END AS event_date
FROM waves
JOIN firsts USING (ccn)
