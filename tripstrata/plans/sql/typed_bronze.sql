SELECT * FROM trips_typed
