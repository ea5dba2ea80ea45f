SELECT vendorid,
       count(cents) AS checked_trips,
       count(*) - count(cents) AS unchecked_trips,
       count(*) FILTER (cents <> 0) AS mismatched_trips,
       sum(greatest(cents, 0))::BIGINT AS over_cents,
       sum(greatest(-cents, 0))::BIGINT AS under_cents
FROM (
  SELECT vendorid, 100 * (total_amount - fare_amount - extra - mta_tax - tip_amount - tolls_amount
                          - improvement_surcharge) AS cents
  FROM (
    SELECT vendorid, try_cast(COLUMNS('amount|extra|tax|surcharge')::VARCHAR AS DECIMAL(24, 2))
    FROM trips_typed
  )
)
GROUP BY vendorid
