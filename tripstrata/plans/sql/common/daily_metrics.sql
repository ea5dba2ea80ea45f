SELECT pickup_date,
       count(*) AS trip_count,
       sum(total_amount)::BIGINT AS total_revenue,
       (200 * sum(total_amount) + count(*)) // (2 * count(*)) / 100 AS avg_total_amount,
       (2000 * sum(trip_distance) + count(*)) // (2 * count(*)) / 1000 AS avg_trip_distance,
       (2000 * sum(date_diff('second', pickup_ts, dropoff_ts)) + 60 * count(*))
         // (120 * count(*)) / 1000 AS avg_trip_duration
FROM source
WHERE is_valid_trip
GROUP BY pickup_date
