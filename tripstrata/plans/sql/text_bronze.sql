SELECT * FROM trips_text
