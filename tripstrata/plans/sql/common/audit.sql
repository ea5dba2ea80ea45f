SELECT *,
       pickup_ts::DATE AS pickup_date,
       date_diff('second', pickup_ts, dropoff_ts) / 60 AS trip_duration_min,
       pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AS has_valid_timestamps,
       trip_duration_min > 0 AS has_positive_duration,
       trip_duration_min <= 360 AS duration_within_6h,
       trip_distance > 0 AS has_positive_distance,
       total_amount >= 0 AS has_non_negative_amount,
       has_valid_timestamps AND has_positive_duration AND duration_within_6h
         AND has_positive_distance AND has_non_negative_amount AS is_valid_trip,
       CASE WHEN NOT has_valid_timestamps THEN 'missing_timestamp'
            WHEN NOT has_positive_duration THEN 'non_positive_duration'
            WHEN NOT duration_within_6h THEN 'duration_gt_6h'
            WHEN NOT has_positive_distance THEN 'non_positive_distance'
            WHEN NOT has_non_negative_amount THEN 'negative_amount' END AS invalid_reason
FROM (
  SELECT bronze AS given,
         COLUMNS('datetime|itude|flag|file'),
         try_cast(trunc(try_cast(regexp_extract(
           COLUMNS('id$|count|distance|type|amount|extra|tax|surcharge'),
           '^ *[+-]?(\d+\.?\d*|\.\d+) *$') AS DOUBLE)) AS INTEGER),
         try_strptime(regexp_extract(
           COLUMNS('tpep_(\w+)_datetime'),
           '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS '\1_ts'
  FROM source AS bronze
)
