SELECT message_id, if(is_valid, 'clean', 'quarantine') AS destination, vendorid, pickup_ts,
       dropoff_ts, trip_duration_min, trip_distance, total_amount, invalid_reasons
FROM screened_feed
