"""Column names shared by the jobs."""

# The eight fields the ingest takes from every trip message, in wire spelling.
MESSAGE_FIELDS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "passenger_count",
    "PULocationID",
    "DOLocationID",
)

# The same fields as they are named after decoding (lower case).
DECODED_FIELDS = tuple(name.lower() for name in MESSAGE_FIELDS)

# The three measures that are cast to 32-bit floats.
MEASURES = ("trip_distance", "fare_amount", "tip_amount")

# Columns of the monthly trip file, in file order.
TRIP_RECORD_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
)

# Columns of the trips table the ingest writes (names lower-cased).
STORED_TRIP_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "passenger_count",
    "pulocationid",
    "dolocationid",
    "pickup_time",
    "dropoff_time",
    "trip_duration_minutes",
    "valid",
    "pu_zone",
    "pu_borough",
    "do_zone",
    "do_borough",
)

# Columns of the rejected-trips table: the stored columns without zones.
REJECTED_TRIP_COLUMNS = STORED_TRIP_COLUMNS[:12]

# Message position, the identifier of a trip in the stream.
MESSAGE_KEY = ("partition", "offset")

# Zone columns added by the lookup join.
ZONE_COLUMNS = ("pu_zone", "pu_borough", "do_zone", "do_borough")
