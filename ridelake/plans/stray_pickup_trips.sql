WITH months AS (
  SELECT date_trunc('month', pickup_time)::DATE AS month, count(*) AS n
  FROM stored_trips WHERE pickup_time IS NOT NULL
  GROUP BY 1
),
main AS (SELECT month FROM months ORDER BY n DESC, month LIMIT 1)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pickup_time,
  date_trunc('month', pickup_time)::DATE AS pickup_month_start,
  pulocationid, dolocationid, fare_amount
FROM stored_trips
WHERE valid AND pickup_time IS NOT NULL
  AND date_trunc('month', pickup_time)::DATE <> (SELECT month FROM main)
