SELECT trip_distance::DOUBLE AS trip_distance, trip_duration_minutes,
  CASE WHEN regexp_matches(pulocationid, '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(pulocationid) AS INTEGER) END AS pulocationid,
  CASE WHEN regexp_matches(dolocationid, '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(dolocationid) AS INTEGER) END AS dolocationid,
  CASE WHEN regexp_matches(passenger_count, '^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff]([Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(passenger_count) AS DOUBLE) END AS passenger_count,
  hour(pickup_time) AS pickup_hour, isodow(pickup_time) - 1 AS pickup_dayofweek, month(pickup_time) AS pickup_month,
  fare_amount::DOUBLE AS fare_amount
FROM stored_trips
