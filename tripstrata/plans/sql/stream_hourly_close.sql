SELECT hour_start,
       count(*) FILTER (is_on_time) AS on_time_trips,
       sum(if(is_on_time, total_amount, 0)) AS on_time_revenue,
       count(*) FILTER (NOT is_on_time) AS late_trips,
       sum(if(is_on_time, 0, total_amount)) AS late_revenue
FROM (
  SELECT *, date_trunc('hour', pickup_ts) AS hour_start,
         received_at < hour_start + INTERVAL 7 HOUR AS is_on_time
  FROM screened_feed
  WHERE is_valid
)
GROUP BY hour_start
