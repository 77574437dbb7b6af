SELECT tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time,
  trip_distance, fare_amount, tip_amount, passenger_count,
  CASE WHEN regexp_matches(pulocationid, '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(pulocationid) AS INTEGER) END AS pulocationid,
  CASE WHEN regexp_matches(dolocationid, '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(dolocationid) AS INTEGER) END AS dolocationid,
  trip_duration_minutes, valid, pu_zone, pu_borough, do_zone, do_borough
FROM stored_trips WHERE valid
