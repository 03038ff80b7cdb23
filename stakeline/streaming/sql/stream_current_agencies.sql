SELECT ccn, min(snapshot_date) AS first_date, max(snapshot_date) AS latest_date,
       last(provider_name ORDER BY snapshot_date) AS provider_name,
       last(state ORDER BY snapshot_date) AS state,
       last(declared_ownership_type ORDER BY snapshot_date) AS declared_ownership_type,
       last(quality_star ORDER BY snapshot_date) FILTER (quality_star IS NOT NULL) AS last_star,
       max(snapshot_date) FILTER (quality_star IS NOT NULL) AS last_star_date
FROM conform_quality
GROUP BY ccn
