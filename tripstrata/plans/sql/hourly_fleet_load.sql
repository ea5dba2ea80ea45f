WITH spans AS (
  SELECT date_trunc('second', pickup_ts) AS start, date_trunc('second', dropoff_ts) AS stop,
         unnest(range(date_trunc('hour', pickup_ts), stop, INTERVAL 1 HOUR)) AS hour_start
  FROM screened WHERE is_valid
), instants AS (
  SELECT hour_start, instant, count(*) AS under_way
  FROM (SELECT DISTINCT hour_start, greatest(start, hour_start) AS instant FROM spans)
  JOIN spans USING (hour_start)
  WHERE start <= instant AND instant < stop
  GROUP BY ALL
)
SELECT *
FROM (
  SELECT hour_start, count(*) AS active_trips,
         sum(date_diff('second', greatest(start, hour_start),
                       least(stop, hour_start + INTERVAL 1 HOUR)))::BIGINT AS occupied_seconds
  FROM spans GROUP BY ALL
)
JOIN (
  SELECT hour_start, max(under_way) AS peak_trips,
         first(instant ORDER BY under_way DESC, instant) AS peak_at
  FROM instants GROUP BY ALL
) USING (hour_start)
