WITH named AS (
    SELECT name_key, owner_name, associate_id_owner, count(*) OVER (PARTITION BY owner_name) AS uses
    FROM owner_snapshots
    JOIN owner_name_keys USING (owner_name)
)
SELECT name_key, count(*) AS roster_rows, count(DISTINCT owner_name) AS spellings,
       count(DISTINCT associate_id_owner) AS owner_ids,
       first(owner_name ORDER BY uses DESC, owner_name) AS usual_spelling
FROM named
GROUP BY name_key
