SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY origin_x, origin_y) AS origin_share
FROM (
  SELECT floor(pickup_longitude * 100)::INTEGER AS origin_x,
         floor(pickup_latitude * 100)::INTEGER AS origin_y,
         floor(dropoff_longitude * 100)::INTEGER AS dest_x,
         floor(dropoff_latitude * 100)::INTEGER AS dest_y,
         count(*) AS trip_count, sum(total_amount) AS total_revenue,
         avg(trip_duration_min) AS avg_duration_min
  FROM screened
  WHERE is_valid AND isfinite(total_amount)
    AND pickup_longitude BETWEEN -42 AND -41 AND pickup_latitude BETWEEN 36 AND 37
    AND dropoff_longitude BETWEEN -42 AND -41 AND dropoff_latitude BETWEEN 36 AND 37
  GROUP BY ALL
)
