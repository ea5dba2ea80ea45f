SELECT column_name,
       count(*) FILTER (is_row AND value IS NULL) AS null_count,
       count(value) - count(finite) AS nonfinite_count,
       count(*) FILTER (finite = 0) AS zero_count,
       count(*) FILTER (finite < 0) AS negative_count,
       count(DISTINCT finite) AS distinct_count,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
       stddev_pop(finite) AS stddev_value, median(finite) AS median_value
FROM (
  SELECT *, if(isfinite(value), value, NULL) AS finite
  FROM (
    SELECT true AS is_row,
           COLUMNS(
             * EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag)
           )::DOUBLE
    FROM trips_typed
    UNION ALL BY NAME
    SELECT false AS is_row
  ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
)
GROUP BY column_name
