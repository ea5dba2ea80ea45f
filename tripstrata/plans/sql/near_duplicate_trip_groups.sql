WITH RECURSIVE trips AS MATERIALIZED (
  SELECT row_number() OVER () AS id, vendorid, trip_distance, total_amount,
         date_trunc('second', pickup_ts) AS pickup, date_trunc('second', dropoff_ts) AS dropoff
  FROM screened
  WHERE is_valid AND vendorid IS NOT NULL AND isfinite(trip_distance) AND isfinite(total_amount)
), links AS MATERIALIZED (
  SELECT a.id, b.id AS other
  FROM trips AS a JOIN trips AS b USING (vendorid, trip_distance, total_amount)
  WHERE abs(date_diff('second', a.pickup, b.pickup)) <= 30
    AND abs(date_diff('second', a.dropoff, b.dropoff)) <= 30
), reachable AS (
  SELECT id, other FROM links
  UNION
  SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
)
SELECT vendorid, trip_distance, total_amount, min(pickup) AS first_pickup,
       max(pickup) AS last_pickup, min(dropoff) AS first_dropoff, count(*) AS trip_count,
       total_amount * (count(*) - 1) AS excess_revenue
FROM trips JOIN (SELECT id, min(other) AS component FROM reachable GROUP BY id) USING (id)
GROUP BY component, vendorid, trip_distance, total_amount
HAVING count(*) > 1
