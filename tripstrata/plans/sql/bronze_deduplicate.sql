SELECT * EXCLUDE (_source_file), min(_source_file) AS _source_file, count(*) AS copies,
       count(DISTINCT trips_text._source_file) AS file_count
FROM trips_text
GROUP BY ALL
