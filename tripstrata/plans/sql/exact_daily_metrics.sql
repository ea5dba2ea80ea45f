SELECT pickup_date,
       count(*) AS trip_count,
       (sum(cents) * 0.01)::DECIMAL(20, 2) AS total_revenue,
       (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_total_amount,
       (20 * sum(hundredths) + count(*)) // (2 * count(*)) / 1000 AS avg_trip_distance,
       (2000 * sum(date_diff('second', pickup_ts, dropoff_ts)) + 60 * count(*))
         // (120 * count(*)) / 1000 AS avg_trip_duration
FROM (
  SELECT *,
         (100 * try_cast(given.total_amount AS DECIMAL(10, 2)))::BIGINT AS cents,
         (100 * try_cast(given.trip_distance AS DECIMAL(10, 2)))::BIGINT AS hundredths
  FROM audited
  WHERE has_positive_duration AND duration_within_6h
    AND trip_distance IS NOT NULL AND total_amount IS NOT NULL
)
WHERE hundredths > 0 AND cents >= 0
GROUP BY pickup_date
