SELECT limit_min,
       count(*) FILTER (trip_duration_min <= limit_min) AS kept_trips,
       count(*) FILTER (trip_duration_min > limit_min) AS rejected_trips,
       sum(if(trip_duration_min <= limit_min AND isfinite(total_amount), total_amount, 0))
         AS kept_revenue,
       sum(if(trip_duration_min > limit_min AND isfinite(total_amount), total_amount, 0))
         AS rejected_revenue
FROM unnest([30, 60, 120, 180, 360, 720, 1440]) AS limits(limit_min)
LEFT JOIN (SELECT * FROM screened WHERE is_valid OR invalid_reasons = ['duration_gt_6hr']) ON true
GROUP BY limit_min
