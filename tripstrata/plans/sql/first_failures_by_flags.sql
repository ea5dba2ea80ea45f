SELECT COLUMNS('^has_|_6h$'), invalid_reason, count(*) AS count FROM audited GROUP BY ALL
