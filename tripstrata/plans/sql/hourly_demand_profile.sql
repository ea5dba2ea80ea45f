SELECT isodow(pickup_ts)::INTEGER AS pickup_weekday, hour(pickup_ts)::INTEGER AS pickup_hour,
       count(*) AS trip_count, count(DISTINCT trip_date) AS day_count,
       trip_count / day_count AS trips_per_day, sum(total_amount) AS total_revenue,
       median(trip_duration_min) AS median_duration_min,
       sum(trip_distance) / (sum(trip_duration_min) / 60) AS speed_mph
FROM screened
WHERE is_valid AND isfinite(trip_distance) AND isfinite(total_amount)
GROUP BY pickup_weekday, pickup_hour
