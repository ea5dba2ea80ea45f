SELECT window_start, invalid_reason, count(*) AS invalid_count, message_count,
       count(*) / message_count AS invalid_share, 20 * count(*) > message_count AS alert
FROM (
  SELECT window_start, count(*) OVER (PARTITION BY window_start) AS message_count,
         unnest(invalid_reasons) AS invalid_reason
  FROM (
    SELECT invalid_reasons,
           time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(unnest([0, 15, 30, 45]))
             AS window_start
    FROM screened_feed
  )
)
GROUP BY window_start, invalid_reason, message_count
