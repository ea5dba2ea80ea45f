SELECT invalid_reason, count(*) AS count FROM audited WHERE NOT is_valid_trip GROUP BY ALL
