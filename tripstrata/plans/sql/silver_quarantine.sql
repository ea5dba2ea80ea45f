SELECT * EXCLUDE (trip_date) FROM screened WHERE NOT is_valid
