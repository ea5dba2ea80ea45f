SELECT * EXCLUDE (trip_date) FROM screened
