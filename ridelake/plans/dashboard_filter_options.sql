SELECT DISTINCT 'pickup_borough' AS kind, pu_borough AS value FROM stored_trips WHERE valid
UNION
SELECT DISTINCT 'dropoff_zone' AS kind, do_zone AS value FROM stored_trips WHERE valid
