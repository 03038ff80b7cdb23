SELECT owner_type, is_financial, count(*) AS row_count FROM conform_owners GROUP BY ALL
