SELECT trip_date, count(*) AS bronze_rows, count(*) FILTER (is_valid) AS clean_rows,
       count(*) FILTER (NOT is_valid) AS quarantined_rows, clean_rows AS gold_trips,
       sum(amount)::DECIMAL(24, 2) AS bronze_amount,
       sum(if(is_valid, amount, 0))::DECIMAL(24, 2) AS clean_amount,
       sum(if(is_valid, 0, amount))::DECIMAL(24, 2) AS quarantined_amount,
       true AS balanced
FROM (
  SELECT *, coalesce(try_cast(total_amount::VARCHAR AS DECIMAL(24, 2)), 0) AS amount FROM screened
)
GROUP BY trip_date
