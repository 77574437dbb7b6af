SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, tip_amount, passenger_count, pulocationid, dolocationid, pickup_time, dropoff_time, trip_duration_minutes, valid, pu_zone, pu_borough, do_zone, do_borough, count(*) AS copies
FROM stored_trips
GROUP BY ALL
HAVING count(*) > 1
