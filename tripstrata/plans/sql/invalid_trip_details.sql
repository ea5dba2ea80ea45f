SELECT pickup_ts, dropoff_ts, trip_duration_min, trip_distance, total_amount, invalid_reason,
       payment_type
FROM audited
WHERE NOT is_valid_trip
