SELECT nullif(COLUMNS(*), '')
FROM (
  SELECT fields[1] AS vendorid, fields[2] AS tpep_pickup_datetime,
         fields[3] AS tpep_dropoff_datetime, fields[4] AS passenger_count,
         fields[5] AS trip_distance, fields[6] AS pickup_longitude, fields[7] AS pickup_latitude,
         fields[8] AS ratecodeid, fields[9] AS store_and_fwd_flag, fields[10] AS dropoff_longitude,
         fields[11] AS dropoff_latitude, fields[12] AS payment_type, fields[13] AS fare_amount,
         fields[14] AS extra, fields[15] AS mta_tax, fields[16] AS tip_amount,
         fields[17] AS tolls_amount, fields[18] AS improvement_surcharge,
         fields[19] AS total_amount, file_name AS _source_file
  FROM source
  WHERE NOT is_header
)
