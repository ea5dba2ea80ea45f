SELECT COLUMNS('^has_|_6h$'), is_valid_trip, count(*) AS count FROM audited GROUP BY ALL
