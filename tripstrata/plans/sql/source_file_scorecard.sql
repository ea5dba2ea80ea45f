SELECT _source_file,
       count(*) AS row_count,
       count(*) FILTER (is_valid_trip) AS valid_rows,
       count(*) FILTER (NOT is_valid_trip) AS invalid_rows,
       count(*) FILTER (is_valid_trip IS NULL) AS undecided_rows,
       invalid_rows / row_count AS invalid_share,
       min(pickup_ts) AS first_pickup,
       max(pickup_ts) AS last_pickup,
       if(file_month = '', NULL, count(*) FILTER (strftime(pickup_ts, '%Y-%m') <> file_month))
         AS other_month_rows
FROM (SELECT *, regexp_extract(_source_file, '\d{4}-\d{2}') AS file_month FROM audited)
GROUP BY _source_file, file_month
