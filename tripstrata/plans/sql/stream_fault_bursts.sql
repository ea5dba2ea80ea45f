SELECT vendorid, min(received_at) AS burst_start, max(received_at) AS burst_end,
       count(*) AS fault_count
FROM (
  SELECT *, count(*) FILTER (received_at > previous_at + INTERVAL 10 MINUTE)
              OVER (PARTITION BY vendorid ORDER BY received_at) AS burst
  FROM (
    SELECT *, lag(received_at) OVER (PARTITION BY vendorid ORDER BY received_at) AS previous_at
    FROM screened_feed
    WHERE NOT is_valid
  )
)
GROUP BY vendorid, burst
