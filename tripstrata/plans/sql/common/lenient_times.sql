SELECT *, (floor(epoch(dropoff_ts)) - floor(epoch(pickup_ts))) / 60 AS trip_duration_min
FROM (
  SELECT given, is_valid_trip, times[1] AS pickup_ts, times[2] AS dropoff_ts
  FROM (
    SELECT given, is_valid_trip, list_transform(
             list_transform([tpep_pickup_datetime, tpep_dropoff_datetime], lambda t: regexp_extract(
               trim(t),
               '^(\d{4}-\d\d?-\d\d?)'
                 || '(?:[ T](\d\d?:\d\d?)(:\d\d?)?(\.\d+)?(?:Z|([+-])(\d\d:\d\d))?)?$',
               ['day', 'clock', 'seconds', 'fraction', 'sign', 'zone'])),
             lambda p: try_strptime(
                 concat(p.day, ' ', coalesce(nullif(p.clock, ''), '0:0'),
                        coalesce(nullif(p.seconds, ''), ':0')), '%Y-%m-%d %H:%M:%S')
               + to_microseconds(floor(('0' || p.fraction)::DECIMAL(18, 12) * 1000000)::BIGINT)
               - coalesce(nullif(p.zone, '') || ':00', '0:00:00')::INTERVAL
                 * if(p.sign = '-', -1, 1)
           ) AS times
    FROM source
  )
)
