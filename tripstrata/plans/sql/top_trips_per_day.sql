SELECT trip_date, rank() OVER (day ORDER BY total_amount DESC)::INTEGER AS amount_rank, vendorid,
       pickup_ts, trip_distance, total_amount,
       total_amount / nullif(sum(total_amount) OVER day, 0) AS revenue_share
FROM screened
WHERE is_valid AND isfinite(total_amount)
WINDOW day AS (PARTITION BY trip_date)
QUALIFY amount_rank <= 10
