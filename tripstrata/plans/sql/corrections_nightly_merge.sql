SELECT *
FROM corrected
LEFT JOIN (
  SELECT correction_id, min(delivered_at)::DATE AS load_date FROM correction_deliveries GROUP BY ALL
) USING (correction_id)
