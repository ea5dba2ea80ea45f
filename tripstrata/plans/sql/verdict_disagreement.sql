SELECT CASE WHEN is_valid_trip THEN 'valid' WHEN NOT is_valid_trip THEN 'invalid'
            ELSE 'undecided' END AS first_verdict,
       coalesce(trip_duration_min > 0 AND trip_duration_min <= 360
                AND numbers[1] > 0 AND numbers[2] >= 0, false) AS lenient_clean,
       count(*) AS trip_count
FROM (
  SELECT *, list_transform([given.trip_distance, given.total_amount], lambda n: try_cast(
           regexp_extract(n, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *$') AS DOUBLE
         )) AS numbers
  FROM lenient
)
GROUP BY ALL
