SELECT _source_file, count(*) AS count FROM exports GROUP BY ALL
