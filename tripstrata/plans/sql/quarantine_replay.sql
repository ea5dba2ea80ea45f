SELECT * EXCLUDE (pickup_ts, dropoff_ts, trip_date, invalid_reasons, is_valid, charges)
FROM (
  SELECT * REPLACE (
           least(pickup_ts, dropoff_ts) AS tpep_pickup_datetime,
           greatest(pickup_ts, dropoff_ts) AS tpep_dropoff_datetime,
           abs(trip_duration_min) AS trip_duration_min,
           coalesce(total_amount, if(isfinite(charges), round(charges, 2), NULL)) AS total_amount),
         if(dropoff_ts < pickup_ts, ['swap_times'], [])
           || if(total_amount IS NULL, ['rebuild_total'], []) AS repairs
  FROM (
    SELECT *, fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
             AS charges
    FROM screened
    WHERE NOT is_valid
  )
)
WHERE trip_duration_min > 0 AND trip_duration_min <= 360 AND trip_distance > 0 AND total_amount >= 0
