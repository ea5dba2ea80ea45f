SELECT * EXCLUDE (given, pickup_date, is_valid_trip, invalid_reason) FROM audited
