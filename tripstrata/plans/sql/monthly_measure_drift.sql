WITH measured AS (
  SELECT *
  FROM (
    SELECT date_trunc('month', trip_date)::DATE AS month, trip_distance, trip_duration_min,
           total_amount
    FROM screened
    WHERE is_valid
  ) UNPIVOT (value FOR measure IN (trip_distance, trip_duration_min, total_amount))
  WHERE isfinite(value)
), months AS (
  SELECT month, measure, list(value ORDER BY value) AS sorted, count(*) AS n
  FROM measured
  GROUP BY ALL
), compared AS (
  SELECT later.month AS trip_month, measure, later.n AS value_count, earlier.n AS previous_count,
         later.sorted AS current_values, earlier.sorted AS previous_values,
         list_select(earlier.sorted, [(k * earlier.n + 9) // 10 FOR k IN range(1, 10)]) AS edges
  FROM months AS later JOIN months AS earlier USING (measure)
  WHERE later.month = earlier.month + INTERVAL 1 MONTH
), bucketed AS (
  SELECT trip_month, measure, value_count, previous_count, unnest(range(10)) AS bucket,
         [len([edge FOR edge IN edges IF edge < v]) FOR v IN current_values] AS current_buckets,
         [len([edge FOR edge IN edges IF edge < v]) FOR v IN previous_values] AS previous_buckets
  FROM compared
)
SELECT trip_month, measure, value_count, previous_count,
       sum((share - previous_share) * ln(share / previous_share)) AS psi
FROM (
  SELECT *,
         (len([b FOR b IN current_buckets IF b = bucket]) + 0.5) / (value_count + 5) AS share,
         (len([b FOR b IN previous_buckets IF b = bucket]) + 0.5) / (previous_count + 5)
           AS previous_share
  FROM bucketed
)
GROUP BY ALL
