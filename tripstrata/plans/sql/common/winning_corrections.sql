SELECT *, count(*) OVER trip AS version_count
FROM (SELECT DISTINCT * FROM source)
WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
  AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
WINDOW trip AS (PARTITION BY vendorid, tpep_pickup_datetime, pickup_longitude, pickup_latitude)
QUALIFY row_number() OVER (trip ORDER BY received_at DESC, correction_id DESC) = 1
