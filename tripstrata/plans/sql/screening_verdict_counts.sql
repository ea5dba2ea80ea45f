SELECT is_valid, count(*) AS count FROM screened GROUP BY ALL
