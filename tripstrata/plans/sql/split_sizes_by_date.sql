SELECT trip_date, if(is_valid, 'clean', 'quarantine') AS destination, count(*) AS count
FROM screened
GROUP BY ALL
