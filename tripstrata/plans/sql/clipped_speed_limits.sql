WITH RECURSIVE kept AS (
  SELECT hour(pickup_ts)::INTEGER AS pickup_hour, 0 AS step,
         trip_distance / (trip_duration_min / 60) AS mph
  FROM screened
  WHERE is_valid AND isfinite(trip_distance)
  UNION ALL
  SELECT pickup_hour, step + 1, mph
  FROM (
    SELECT *, abs(mph - avg(mph) OVER same) > 3 * stddev_pop(mph) OVER same + 1e-9 AS is_out
    FROM kept
    WINDOW same AS (PARTITION BY pickup_hour)
  )
  QUALIFY NOT is_out AND bool_or(is_out) OVER (PARTITION BY pickup_hour)
)
SELECT pickup_hour, count(*) AS kept_trips, max(count(*)) OVER same - count(*) AS removed_trips,
       step AS rounds, avg(mph) AS mean_mph, stddev_pop(mph) AS stddev_mph,
       avg(mph) + 3 * stddev_pop(mph) AS upper_mph
FROM kept
GROUP BY pickup_hour, step
WINDOW same AS (PARTITION BY pickup_hour)
QUALIFY step = max(step) OVER same
