SELECT PULocationID, count(*) AS trips, count(*) / (SELECT count(*) FROM trip_records) AS share
FROM trip_records GROUP BY PULocationID
