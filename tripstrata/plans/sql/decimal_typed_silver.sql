SELECT * EXCLUDE (given),
       list_filter(
         json_keys(to_json(given)),
         lambda name: (to_json(given) ->> name) IS NOT NULL AND (to_json(typed) ->> name) IS NULL
       ) AS failed_columns
FROM (
  SELECT whole.given, whole.vendorid, whole.passenger_count, whole.ratecodeid, whole.payment_type,
         whole.pickup_ts AS tpep_pickup_datetime, whole.dropoff_ts AS tpep_dropoff_datetime,
         store_and_fwd_flag, _source_file,
         try_cast(regexp_extract(COLUMNS('itude'), '^ *[+-]?(\d+\.?\d*|\.\d+) *$') AS DOUBLE),
         try_cast(regexp_extract(COLUMNS('distance|amount|extra|tax|surcharge'),
                                 '^ *[+-]?(\d+\.?\d*|\.\d+) *$') AS DECIMAL(10, 2))
  FROM (SELECT audited AS whole, given.* FROM audited)
) AS typed
