SELECT vendorid, count(*) AS count FROM trips_typed GROUP BY ALL
