SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pickup_ts, dropoff_ts FROM audited
