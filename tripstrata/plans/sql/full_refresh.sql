SELECT trip_date, count(*) AS trip_count, avg(trip_distance) AS avg_trip_distance,
       avg(trip_duration_min) AS avg_duration_min, sum(total_amount) AS total_revenue
FROM screened_inbox
WHERE is_valid
GROUP BY ALL
