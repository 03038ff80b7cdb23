WITH headers AS (
    SELECT source_key, snapshot_date, cell.raw_header, count(cell.raw_value) AS filled_count
    FROM (SELECT source_key, snapshot_date, unnest(cells) AS cell FROM archive_rows)
    WHERE cell.raw_header IS NOT NULL
    GROUP BY ALL
), named AS (
    SELECT *, trim(regexp_replace(raw_header, '[^\pL\pN_]', ' ', 'g')) AS words,
           lower(regexp_replace(words, '[ _]+', '_', 'g')) AS column_name
    FROM headers
)
SELECT source_key, snapshot_date, raw_header, column_name,
       count(*) OVER (PARTITION BY source_key, snapshot_date, column_name) > 1 AS collides,
       filled_count
FROM named
