SELECT *
FROM source
ANTI JOIN winners USING (vendorid, tpep_pickup_datetime, pickup_longitude, pickup_latitude)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, is_void, version_count) FROM winners WHERE NOT is_void
