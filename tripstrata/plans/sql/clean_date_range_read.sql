SELECT pickup_date, pickup_ts, dropoff_ts, trip_duration_min, vendorid, trip_distance,
       total_amount, _source_file
FROM audited
WHERE is_valid_trip AND pickup_date BETWEEN DATE '2024-03-11' AND DATE '2024-03-17'
