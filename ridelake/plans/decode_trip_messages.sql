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
)
SELECT * FROM decoded
