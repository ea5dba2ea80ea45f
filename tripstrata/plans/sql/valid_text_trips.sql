SELECT * EXCLUDE (given) FROM audited WHERE is_valid_trip
