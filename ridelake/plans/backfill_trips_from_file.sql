WITH zones AS (SELECT CASE WHEN regexp_matches(location_id, '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(location_id) AS INTEGER) END AS location_id, zone, borough FROM taxi_zones),
typed AS (
  SELECT tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time,
    trip_distance::FLOAT AS trip_distance, fare_amount::FLOAT AS fare_amount, tip_amount::FLOAT AS tip_amount,
    passenger_count, PULocationID AS pulocationid, DOLocationID AS dolocationid,
    (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60.0 AS trip_duration_minutes
  FROM trip_records
)
SELECT t.*, pu.zone AS pu_zone, pu.borough AS pu_borough, dz.zone AS do_zone, dz.borough AS do_borough
FROM typed t
LEFT JOIN zones pu ON t.pulocationid = pu.location_id
LEFT JOIN zones dz ON t.dolocationid = dz.location_id
WHERE t.trip_distance > 0 AND t.trip_distance < 100 AND t.fare_amount > 0 AND t.tip_amount >= 0
  AND t.pickup_time IS NOT NULL AND t.dropoff_time IS NOT NULL AND t.passenger_count IS NOT NULL
