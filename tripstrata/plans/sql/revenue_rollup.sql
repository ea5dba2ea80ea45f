WITH levels AS (
  SELECT (3 - bit_count(grouping(trip_month, vendorid, payment_type)))::INTEGER AS depth,
         trip_month, vendorid, payment_type, count(*) AS trip_count,
         sum(total_amount) AS total_revenue
  FROM (SELECT *, date_trunc('month', trip_date)::DATE AS trip_month FROM screened)
  WHERE is_valid AND isfinite(total_amount)
  GROUP BY ROLLUP (trip_month, vendorid, payment_type)
  HAVING count(*) > 0
)
SELECT child.*, child.total_revenue / nullif(parent.total_revenue, 0) AS parent_share
FROM levels AS child
LEFT JOIN levels AS parent
  ON parent.depth = child.depth - 1
  AND (parent.depth < 1 OR parent.trip_month = child.trip_month)
  AND (parent.depth < 2 OR parent.vendorid IS NOT DISTINCT FROM child.vendorid)
