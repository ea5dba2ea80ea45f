SELECT pickup_date, count(*) AS audit_rows, count(*) FILTER (is_valid_trip) AS clean_rows
FROM audited
WHERE NOT contains(_source_file, 'trips_2024-01')
GROUP BY ALL
