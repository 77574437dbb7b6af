WITH m AS (
  SELECT "partition", "offset", "timestamp", value FROM trip_messages WHERE value IS NOT NULL
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn,
    first_value("partition") OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS first_partition,
    first_value("offset") OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS first_offset,
    count(*) OVER (PARTITION BY value) AS copies
  FROM m
)
SELECT "partition", "offset", first_partition, first_offset, copies FROM ranked WHERE rn > 1
