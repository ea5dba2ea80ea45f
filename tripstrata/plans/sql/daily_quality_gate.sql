SELECT trip_date, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS quarantined_count,
       quarantined_count / row_count AS quarantined_share,
       10 * quarantined_count <= row_count AS published,
       if(published, count(*) FILTER (is_valid), NULL) AS trip_count,
       if(published, sum(total_amount) FILTER (is_valid), NULL) AS total_revenue
FROM screened
GROUP BY trip_date
