WITH zones AS (SELECT CASE WHEN regexp_matches(location_id, '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(location_id) AS INTEGER) END AS location_id, zone, borough FROM taxi_zones)
SELECT location_id, count(*) AS listings,
  list_sort(list(zone) FILTER (WHERE zone IS NOT NULL)) || list_resize(([]::VARCHAR[]), count(*) FILTER (WHERE zone IS NULL)::INTEGER) AS zones
FROM zones
GROUP BY location_id
HAVING count(*) > 1
