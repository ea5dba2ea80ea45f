SELECT folder,
       (SELECT count(DISTINCT file_name) FROM drop_files WHERE folder = folders.folder)
         AS csv_files,
       count(*) FILTER (NOT is_header) AS records,
       count(*) FILTER (len(fields) <> len(header)) AS malformed_records,
       count(*) FILTER (is_header AND list_transform(header, lambda name: lower(trim(name))) <> [
         'vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
         'trip_distance', 'pickup_longitude', 'pickup_latitude', 'ratecodeid',
         'store_and_fwd_flag', 'dropoff_longitude', 'dropoff_latitude', 'payment_type',
         'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
         'improvement_surcharge', 'total_amount']) AS bad_headers,
       CASE WHEN folder NOT IN (SELECT folder FROM drop_files) THEN 'no_files'
            WHEN bad_headers > 0 THEN 'bad_header'
            WHEN malformed_records > 0 THEN 'malformed'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT folder FROM drop_lines) AS folders
LEFT JOIN drop_fields USING (folder)
GROUP BY folder
