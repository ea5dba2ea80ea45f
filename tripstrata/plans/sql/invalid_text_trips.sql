SELECT * EXCLUDE (given) FROM audited WHERE NOT is_valid_trip
