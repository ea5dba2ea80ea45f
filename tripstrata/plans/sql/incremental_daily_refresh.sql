SELECT trip_date, count(*) AS trip_count, avg(trip_distance) AS avg_trip_distance,
       avg(trip_duration_min) AS avg_duration_min, sum(total_amount) AS total_revenue,
       count(message_id) > 0 AS refreshed
FROM (SELECT * FROM screened UNION ALL BY NAME SELECT * FROM screened_feed)
WHERE is_valid
GROUP BY ALL
