SELECT count(*) AS rows, count(*) FILTER (WHERE valid) AS valid_rows FROM stored_trips
