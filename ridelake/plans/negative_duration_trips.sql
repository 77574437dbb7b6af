SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount, trip_duration_minutes
FROM stored_trips WHERE trip_duration_minutes <= 0
