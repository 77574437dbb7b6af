WITH raw AS (
  SELECT "partition", "offset", value, try(decode(value)) AS txt FROM trip_messages
),
parsed AS (
  SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) END = 'OBJECT', false) AS is_obj FROM raw
),
reasons AS (
  SELECT "partition", "offset", txt,
    CASE
      WHEN value IS NULL THEN 'null'
      WHEN NOT is_obj THEN 'unparseable'
      WHEN coalesce(json_extract_string(txt, '$."tpep_pickup_datetime"'), json_extract_string(txt, '$."tpep_dropoff_datetime"'), json_extract_string(txt, '$."trip_distance"'), json_extract_string(txt, '$."fare_amount"'), json_extract_string(txt, '$."tip_amount"'), json_extract_string(txt, '$."passenger_count"'), json_extract_string(txt, '$."PULocationID"'), json_extract_string(txt, '$."DOLocationID"')) IS NULL THEN 'no_fields'
    END AS reason
  FROM parsed
)
SELECT "partition", "offset", reason, txt AS payload FROM reasons WHERE reason IS NOT NULL
