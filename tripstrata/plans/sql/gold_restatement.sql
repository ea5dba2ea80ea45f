SELECT trip_date,
       count(*) FILTER (NOT is_after) AS trips_before,
       count(*) FILTER (is_after) AS trips_after,
       coalesce(sum(amount) FILTER (NOT is_after), 0)::DECIMAL(24, 2) AS revenue_before,
       coalesce(sum(amount) FILTER (is_after), 0)::DECIMAL(24, 2) AS revenue_after,
       (revenue_after - revenue_before)::DECIMAL(24, 2) AS revenue_change
FROM (SELECT DISTINCT tpep_pickup_datetime::DATE AS trip_date FROM winners)
LEFT JOIN (
  SELECT *, try_cast(total_amount::VARCHAR AS DECIMAL(24, 2)) AS amount
  FROM (
    SELECT *, false AS is_after FROM screened
    UNION ALL BY NAME
    SELECT *, true AS is_after FROM screened_corrected
  )
  WHERE is_valid
) USING (trip_date)
GROUP BY trip_date
