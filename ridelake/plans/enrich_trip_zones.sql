WITH zones AS (SELECT CASE WHEN regexp_matches(location_id, '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(location_id) AS INTEGER) END AS location_id, zone, borough FROM taxi_zones)
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.PULocationID, t.DOLocationID,
  t.trip_distance, t.fare_amount, t.tip_amount,
  pu.zone AS pu_zone, pu.borough AS pu_borough, dz.zone AS do_zone, dz.borough AS do_borough
FROM trip_records t
LEFT JOIN zones pu ON t.PULocationID = pu.location_id
LEFT JOIN zones dz ON t.DOLocationID = dz.location_id
