WITH trigrams AS (
    SELECT DISTINCT name_key, substr(name_key, unnest(range(1, length(name_key) - 1)), 3) AS trigram
    FROM owner_name_keys
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY name_key) AS size FROM trigrams
)
SELECT a.name_key AS name_a, b.name_key AS name_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a
JOIN sized b USING (trigram)
WHERE a.name_key < b.name_key
GROUP BY a.name_key, b.name_key, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
