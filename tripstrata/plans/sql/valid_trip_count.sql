SELECT count(*) AS row_count FROM audited WHERE is_valid_trip
