WITH trips AS (
  SELECT * FROM trip_records
  WHERE trip_distance::FLOAT > 0 AND trip_distance::FLOAT < 100 AND fare_amount::FLOAT > 0
    AND tip_amount::FLOAT >= 0 AND passenger_count IS NOT NULL
), ends AS (
  SELECT PULocationID AS location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, 1 AS departed FROM trips
  UNION ALL
  SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0 FROM trips
), hours AS (
  SELECT location_id, hour_start, sum(departed) AS departures, sum(1 - departed) AS arrivals FROM ends GROUP BY ALL
)
SELECT location_id::INT AS location_id, hour_start, departures::BIGINT AS departures, arrivals::BIGINT AS arrivals,
  (sum(arrivals - departures) OVER (PARTITION BY location_id ORDER BY hour_start))::BIGINT AS balance
FROM hours
