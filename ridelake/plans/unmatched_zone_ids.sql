WITH known AS (SELECT location_id FROM (SELECT CASE WHEN regexp_matches(location_id, '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(location_id) AS INTEGER) END AS location_id, zone, borough FROM taxi_zones) WHERE location_id IS NOT NULL),
sides AS (
  SELECT 'pickup' AS side, PULocationID AS location_id FROM trip_records
  UNION ALL
  SELECT 'dropoff' AS side, DOLocationID AS location_id FROM trip_records
)
SELECT side, location_id, count(*) AS trips
FROM sides
WHERE location_id IS NULL OR location_id NOT IN (SELECT location_id FROM known)
GROUP BY side, location_id
