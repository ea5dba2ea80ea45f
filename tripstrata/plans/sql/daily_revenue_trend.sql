WITH days AS (
  SELECT trip_date AS day, count(*) AS trips, sum(total_amount) AS revenue
  FROM screened
  WHERE is_valid AND isfinite(total_amount)
  GROUP BY ALL
)
SELECT trip_date,
       sum(if(day = trip_date, trips, 0))::BIGINT AS trip_count,
       sum(if(day = trip_date, revenue, 0)) AS total_revenue,
       sum(if(day > trip_date - 7, revenue, 0)) / 7 AS revenue_avg_7d,
       total_revenue / nullif(sum(if(day = trip_date - 7, revenue, 0)), 0) AS week_ratio,
       sum(if(day >= date_trunc('month', trip_date), revenue, 0)) AS revenue_month_to_date
FROM (
  SELECT DISTINCT unnest(
           generate_series(date_trunc('month', day), last_day(day), INTERVAL 1 DAY)
         )::DATE AS trip_date
  FROM days
)
LEFT JOIN days ON day <= trip_date
GROUP BY trip_date
