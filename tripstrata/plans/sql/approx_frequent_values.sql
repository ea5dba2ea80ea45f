SELECT column_name, column_value, count(*) AS count_estimate
FROM trips_text UNPIVOT (column_value FOR column_name IN (COLUMNS(* EXCLUDE (_source_file))))
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM trips_text)
