SELECT column_name,
       count(trip) FILTER (written IS NULL) AS null_count,
       count(written) FILTER (converted IS NULL) AS unreadable_count,
       count(converted) FILTER (regexp_matches(written, '\.\d*[1-9]')) AS truncated_count,
       count(converted) - truncated_count AS intact_count
FROM (
  SELECT *, trip -> 'given' ->> column_name AS written, trip ->> typed_name AS converted
  FROM (
    SELECT column_name, regexp_replace(column_name, 'tpep_(\w+)_datetime', '\1_ts') AS typed_name
    FROM unnest([
      'vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
      'trip_distance', 'ratecodeid', 'payment_type', 'fare_amount', 'extra', 'mta_tax',
      'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount']) AS names(column_name)
  )
  LEFT JOIN (SELECT to_json(audited) AS trip FROM audited) ON true
)
GROUP BY column_name
