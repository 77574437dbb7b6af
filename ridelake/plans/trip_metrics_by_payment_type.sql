SELECT payment_type, count(*) AS trips,
  coalesce(avg(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END), 0.0) AS avg_fare,
  coalesce(avg(CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END), 0.0) AS avg_tip,
  count(*) FILTER (WHERE tip_amount > 0) / count(*) AS tip_rate
FROM trip_records
GROUP BY payment_type
