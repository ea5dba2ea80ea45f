SELECT * EXCLUDE (faults),
       if(quarantined_count = 0, NULL, list_sort(list_transform(
         ['pickup_dt_null', 'dropoff_dt_null', 'pickup_ts_parse_fail', 'dropoff_ts_parse_fail',
          'duration_null', 'duration_le_0', 'duration_gt_6hr', 'trip_distance_null',
          'trip_distance_le_0', 'total_amount_null', 'total_amount_lt_0'],
         lambda name, place: {
           'others': len(list_filter(faults, lambda fault: fault <> name)),
           'place': place,
           'name': name
         }))[1].name) AS top_reason,
       rank() OVER (PARTITION BY trip_month ORDER BY quarantined_share DESC)::INTEGER AS share_rank
FROM (
  SELECT date_trunc('month', trip_date)::DATE AS trip_month, vendorid, count(*) AS trip_count,
         count(*) FILTER (NOT is_valid) AS quarantined_count,
         quarantined_count / trip_count AS quarantined_share,
         flatten(list(invalid_reasons)) AS faults
  FROM screened
  GROUP BY trip_month, vendorid
)
