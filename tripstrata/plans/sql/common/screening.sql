SELECT *,
       list_filter([
         if(pickup_ts IS NULL, 'pickup_dt_null', NULL),
         if(dropoff_ts IS NULL, 'dropoff_dt_null', NULL),
         if(pickup_ts IS NULL, 'pickup_ts_parse_fail', NULL),
         if(dropoff_ts IS NULL, 'dropoff_ts_parse_fail', NULL),
         if(trip_duration_min IS NULL, 'duration_null', NULL),
         if(trip_duration_min <= 0, 'duration_le_0', NULL),
         if(trip_duration_min > 360, 'duration_gt_6hr', NULL),
         if(trip_distance IS NULL, 'trip_distance_null', NULL),
         if(trip_distance <= 0, 'trip_distance_le_0', NULL),
         if(total_amount IS NULL, 'total_amount_null', NULL),
         if(total_amount < 0, 'total_amount_lt_0', NULL)
       ], lambda reason: reason IS NOT NULL) AS invalid_reasons,
       len(invalid_reasons) = 0 AS is_valid
FROM (
  SELECT *,
         tpep_pickup_datetime AS pickup_ts,
         tpep_dropoff_datetime AS dropoff_ts,
         (floor(epoch(dropoff_ts)) - floor(epoch(pickup_ts))) / 60 AS trip_duration_min,
         pickup_ts::DATE AS trip_date
  FROM source
)
