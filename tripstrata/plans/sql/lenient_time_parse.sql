SELECT given.tpep_pickup_datetime, given.tpep_dropoff_datetime, pickup_ts, dropoff_ts,
       trip_duration_min, pickup_ts::DATE AS trip_date,
       list_filter([
         if(given.tpep_pickup_datetime IS NULL, 'pickup_dt_null', NULL),
         if(given.tpep_dropoff_datetime IS NULL, 'dropoff_dt_null', NULL),
         if(pickup_ts IS NULL, 'pickup_ts_parse_fail', NULL),
         if(dropoff_ts IS NULL, 'dropoff_ts_parse_fail', NULL),
         if(trip_duration_min IS NULL, 'duration_null', NULL),
         if(trip_duration_min <= 0, 'duration_le_0', NULL),
         if(trip_duration_min > 360, 'duration_gt_6hr', NULL)
       ], lambda reason: reason IS NOT NULL) AS time_reasons
FROM lenient
