SELECT folder, file_name, line_no, unknown_fields,
       nullif(COLUMNS(* EXCLUDE (folder, file_name, line_no, unknown_fields)), '')
FROM (
  SELECT folder, file_name, line_no, unknown_fields,
         v[1] AS vendorid, v[2] AS tpep_pickup_datetime, v[3] AS tpep_dropoff_datetime,
         v[4] AS passenger_count, v[5] AS trip_distance, v[6] AS pickup_longitude,
         v[7] AS pickup_latitude, v[8] AS ratecodeid, v[9] AS store_and_fwd_flag,
         v[10] AS dropoff_longitude, v[11] AS dropoff_latitude, v[12] AS payment_type,
         v[13] AS fare_amount, v[14] AS extra, v[15] AS mta_tax, v[16] AS tip_amount,
         v[17] AS tolls_amount, v[18] AS improvement_surcharge, v[19] AS total_amount
  FROM (
    SELECT *,
           [fields[list_position(names, name)] FOR name IN known] AS v,
           [names[i] || '=' || fields[i] FOR i IN range(1, len(names) + 1)
            IF NOT list_contains(known, names[i]) AND fields[i] <> ''] AS unknown_fields
    FROM (
      SELECT *, [lower(trim(name)) FOR name IN header] AS names, [
               'vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
               'trip_distance', 'pickup_longitude', 'pickup_latitude', 'ratecodeid',
               'store_and_fwd_flag', 'dropoff_longitude', 'dropoff_latitude', 'payment_type',
               'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
               'improvement_surcharge', 'total_amount'] AS known
      FROM drop_fields
      WHERE NOT is_header
    )
  )
)
