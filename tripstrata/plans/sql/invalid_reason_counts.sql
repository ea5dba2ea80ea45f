SELECT invalid_reason, count(*) AS invalid_count
FROM (SELECT unnest(invalid_reasons) AS invalid_reason FROM screened)
GROUP BY ALL
