SELECT row_ord, snapshot_date,
       regexp_replace(enrollment_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS enrollment_id,
       associate_id_owner AS owner_id, type_owner AS owner_type, number AS pct,
       EXISTS (SELECT 1 FROM financial_phrases WHERE contains(lower(type_owner), phrase))
           AS is_financial
FROM owner_snapshots
LEFT JOIN number_spellings ON raw_value = percentage_ownership
