-- The normalized form of every owner name that has one.
WITH split AS (
    SELECT DISTINCT owner_name, regexp_extract_all(lower(owner_name), '[\pL\pN]+') AS words
    FROM owner_snapshots
)
SELECT owner_name,
       array_to_string(CASE WHEN words[-1] IN ('llc', 'inc', 'lp', 'ltd', 'corp')
                            THEN array_pop_back(words) ELSE words END, ' ') AS name_key
FROM split
WHERE name_key <> ''
