SELECT * FROM inbox_trips
