SELECT vendorid, tpep_pickup_datetime, _source_file, wkt[1] AS pickup_wkt, wkt[2] AS dropoff_wkt
FROM (
  SELECT *, list_transform(
           [[pickup_longitude, pickup_latitude], [dropoff_longitude, dropoff_latitude]],
           lambda p: if(abs(p[1]) <= 180 AND abs(p[2]) <= 90 AND NOT (p[1] = 0 AND p[2] = 0),
                        'POINT (' || p[1] || ' ' || p[2] || ')', NULL)) AS wkt
  FROM (
    SELECT vendorid, tpep_pickup_datetime, _source_file,
           try_cast(regexp_extract(COLUMNS('itude'), '^ *[+-]?(\d+\.?\d*|\.\d+) *$')
                    AS DECIMAL(18, 6))
    FROM trips_text
  )
)
