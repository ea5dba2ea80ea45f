SELECT folder, position::INTEGER AS position, column_name,
       CASE WHEN bool_and(is_whole AND try_cast(value AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_whole AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(is_number) THEN 'double'
            WHEN bool_and(is_time) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM (
  SELECT folder, unnest(header) AS column_name, generate_subscripts(header, 1) AS position
  FROM (SELECT folder, arg_min(header, file_name) AS header FROM drop_fields GROUP BY folder)
)
LEFT JOIN (
  SELECT *,
         regexp_full_match(value, '[+-]?\d+') AS is_whole,
         regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN') AS is_number,
         try_strptime(value, '%Y-%m-%d %H:%M:%S')::VARCHAR IS NOT DISTINCT FROM value AS is_time
  FROM (
    SELECT folder, unnest(fields) AS value, generate_subscripts(fields, 1) AS position
    FROM drop_fields
    WHERE NOT is_header
  )
  WHERE value <> ''
) USING (folder, position)
GROUP BY ALL
