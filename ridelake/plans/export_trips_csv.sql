SELECT * FROM stored_trips
