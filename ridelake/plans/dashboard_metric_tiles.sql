WITH m AS (SELECT count(*) AS total_trips, coalesce(avg(CASE WHEN isnan(trip_distance::DOUBLE) THEN NULL ELSE trip_distance::DOUBLE END), 0.0) AS avg_distance, coalesce(avg(CASE WHEN isnan(fare_amount::DOUBLE) THEN NULL ELSE fare_amount::DOUBLE END), 0.0) AS avg_fare, coalesce(avg(CASE WHEN isnan(tip_amount::DOUBLE) THEN NULL ELSE tip_amount::DOUBLE END), 0.0) AS avg_tip FROM stored_trips WHERE valid)
SELECT format('{:,}', total_trips) AS total_trips,
  printf('%.2f', avg_distance) || ' mi' AS avg_distance,
  '$' || printf('%.2f', avg_fare) AS avg_fare,
  '$' || printf('%.2f', avg_tip) AS avg_tip
FROM m
