SELECT DISTINCT pickup_time,
  hour(pickup_time) AS pickup_hour,
  dayofweek(pickup_time) AS day_of_week,
  isodow(pickup_time) - 1 AS pickup_dayofweek,
  month(pickup_time) AS pickup_month,
  CASE WHEN dayofweek(pickup_time) IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN hour(pickup_time) BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_night
FROM stored_trips WHERE pickup_time IS NOT NULL
