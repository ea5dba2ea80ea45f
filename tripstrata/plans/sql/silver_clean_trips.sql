SELECT * EXCLUDE (trip_date, invalid_reasons, is_valid) FROM screened WHERE is_valid
