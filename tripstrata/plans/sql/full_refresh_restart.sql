SELECT unnest(['bronze', 'trips_clean', 'investigation_trips', 'invalid_reason_counts',
               'daily_summary', 'vendor_payment_summary']) AS table_name,
       unnest([trips, clean, trips - clean, list_unique(faults)::BIGINT, dates, pairs])
         AS row_count,
       unnest([trips, clean, trips - clean, len(faults), clean, clean]) AS counted
FROM (
  SELECT count(*) AS trips,
         count(*) FILTER (is_valid) AS clean,
         coalesce(flatten(list(invalid_reasons)), []) AS faults,
         count(DISTINCT trip_date) FILTER (is_valid) AS dates,
         count(DISTINCT [vendorid, payment_type]) FILTER (is_valid) AS pairs
  FROM screened_inbox
)
