SELECT pickup_date,
       count(*) FILTER (is_exact) AS exact_trips,
       count(*) FILTER (is_valid_trip) AS truncated_trips,
       count(*) FILTER (is_exact AND NOT is_valid_trip) AS wrongly_rejected,
       count(*) FILTER (is_valid_trip AND NOT is_exact) AS wrongly_accepted,
       sum(if(is_exact, round(total, 2), 0))::DECIMAL(24, 2) AS exact_revenue,
       sum(if(is_valid_trip, total_amount, 0))::BIGINT AS truncated_revenue,
       (exact_revenue - truncated_revenue)::DECIMAL(24, 2) AS revenue_lost
FROM (
  SELECT *, try_cast(given.total_amount AS DECIMAL(34, 22)) AS total,
         try_cast(given.trip_distance AS DECIMAL(34, 22)) > 0 AND total >= 0 AS is_exact
  FROM audited
  WHERE has_positive_duration AND duration_within_6h
    AND trip_distance IS NOT NULL AND total_amount IS NOT NULL
)
GROUP BY pickup_date
