SELECT _source_file, pickup_ts, dropoff_ts,
       given.trip_distance AS distance_text, given.total_amount AS total_text,
       CASE WHEN trip_distance IS NULL AND total_amount IS NULL THEN 'both'
            WHEN trip_distance IS NULL THEN 'trip_distance'
            ELSE 'total_amount' END AS unreadable
FROM audited
WHERE is_valid_trip IS NULL
