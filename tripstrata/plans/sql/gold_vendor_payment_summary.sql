SELECT vendorid, payment_type, count(*) AS trip_count, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_total_amount, avg(trip_distance) AS avg_trip_distance,
       avg(trip_duration_min) AS avg_duration_min
FROM screened
WHERE is_valid
GROUP BY ALL
