SELECT CASE WHEN regexp_matches(location_id, '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(location_id) AS INTEGER) END AS location_id, zone, borough FROM taxi_zones
