SELECT * EXCLUDE (given, pickup_ts, dropoff_ts, pickup_date, trip_duration_min,
                  has_valid_timestamps, has_positive_duration, duration_within_6h,
                  has_positive_distance, has_non_negative_amount, is_valid_trip, invalid_reason)
FROM audited
