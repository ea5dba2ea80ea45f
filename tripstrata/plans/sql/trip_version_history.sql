WITH versions AS (
  SELECT * RENAME (received_at AS valid_from),
         row_number() OVER trip AS version_no, lead(received_at) OVER trip AS valid_to
  FROM (SELECT DISTINCT * FROM trip_corrections)
  WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
    AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
  WINDOW trip AS (PARTITION BY vendorid, tpep_pickup_datetime, pickup_longitude, pickup_latitude
                  ORDER BY received_at, correction_id)
)
SELECT *, valid_to IS NULL AND NOT is_void AS is_current
FROM (
  SELECT * FROM versions
  UNION ALL BY NAME
  SELECT trips_typed.*, 0 AS version_no, false AS is_void, changed.valid_from AS valid_to
  FROM trips_typed
  LEFT JOIN (SELECT * FROM versions WHERE version_no = 1) AS changed
    USING (vendorid, tpep_pickup_datetime, pickup_longitude, pickup_latitude)
)
