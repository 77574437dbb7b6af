WITH t AS (SELECT fare_amount, trip_distance, trip_duration_minutes,
  hour(pickup_time) AS pickup_hour, dayofweek(pickup_time) AS day_of_week,
  CASE WHEN tip_amount > 0 THEN 1 ELSE 0 END AS will_tip, pu_borough
FROM stored_trips
WHERE fare_amount > 0 AND trip_distance > 0 AND trip_duration_minutes > 0
),
c AS (SELECT pu_borough, count(*) AS rows FROM t GROUP BY pu_borough)
SELECT pu_borough,
  CASE WHEN pu_borough IS NOT NULL AND pu_borough <> (SELECT min(pu_borough) FROM c) THEN 'pu_borough_' || pu_borough END AS indicator,
  rows
FROM c
