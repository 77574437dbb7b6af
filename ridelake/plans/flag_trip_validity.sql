WITH raw AS (
  SELECT "partition", "offset", try(decode(value)) AS txt
  FROM trip_messages
),
parsed AS (
  SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) END = 'OBJECT', false) AS is_obj FROM raw
),
decoded AS (
  SELECT "partition", "offset",
    CASE WHEN is_obj THEN json_extract_string(txt, '$."tpep_pickup_datetime"') END AS tpep_pickup_datetime,
    CASE WHEN is_obj THEN json_extract_string(txt, '$."tpep_dropoff_datetime"') END AS tpep_dropoff_datetime,
    CASE WHEN is_obj THEN json_extract_string(txt, '$."trip_distance"') END AS trip_distance,
    CASE WHEN is_obj THEN json_extract_string(txt, '$."fare_amount"') END AS fare_amount,
    CASE WHEN is_obj THEN json_extract_string(txt, '$."tip_amount"') END AS tip_amount,
    CASE WHEN is_obj THEN json_extract_string(txt, '$."passenger_count"') END AS passenger_count,
    CASE WHEN is_obj THEN json_extract_string(txt, '$."PULocationID"') END AS pulocationid,
    CASE WHEN is_obj THEN json_extract_string(txt, '$."DOLocationID"') END AS dolocationid
  FROM parsed
),
typed AS (
  SELECT "partition", "offset", tpep_pickup_datetime, tpep_dropoff_datetime,
    CASE WHEN regexp_matches(trip_distance, '^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff]([Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(trip_distance) AS FLOAT) END AS trip_distance,
    CASE WHEN regexp_matches(fare_amount, '^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff]([Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(fare_amount) AS FLOAT) END AS fare_amount,
    CASE WHEN regexp_matches(tip_amount, '^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff]([Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(tip_amount) AS FLOAT) END AS tip_amount,
    passenger_count, pulocationid, dolocationid,
    TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_time,
    TRY_CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_time
  FROM decoded
),
timed AS (
  SELECT *, (floor(epoch(dropoff_time)) - floor(epoch(pickup_time))) / 60.0 AS trip_duration_minutes FROM typed
),
flagged AS (
  SELECT *,
    (trip_distance > 0) AND (trip_distance < 100) AND (fare_amount > 0) AND (tip_amount >= 0)
      AND (pickup_time IS NOT NULL) AND (dropoff_time IS NOT NULL) AND (passenger_count IS NOT NULL) AS valid
  FROM timed
)
SELECT "partition", "offset", valid FROM flagged
