"""File jobs: the monthly trip file, its CSV forms, messages, exports and backfills."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.columns import STORED_TRIP_COLUMNS, TRIP_RECORD_COLUMNS
from ridelake.functions.parsing import duration_minutes
from ridelake.functions.validity import validity_verdict
from ridelake.operators.durations import estimate_durations
from ridelake.operators.fares import fare_percentiles, odd_fares, store_fare_summaries
from ridelake.operators.moves import plan_moves
from ridelake.operators.neighbours import neighbouring_zones
from ridelake.operators.quality import negative_duration_trips as find_negative_durations
from ridelake.operators.quality import main_month, repaired_trips, repeated_rows, stray_pickups
from ridelake.operators.waiting import idle_times
from ridelake.operators.zones import add_zones, first_listings, taxi_balance
from ridelake.session import new_work_dir
from ridelake.sources.csv import (
    NULL_MARK,
    ROW_INDEX,
    mark_texts,
    read_csv_typed,
    rows_as_text,
    unmark_texts,
    with_row_index,
    write_csv,
)
from ridelake.sources.messages import encode_json, publish_messages
from ridelake.sources.tables import read_parquet, read_stored_trips, read_trip_file, read_zone_shapes, table_path, zone_lookup

# Rows the replay sample keeps from the start of the monthly file.
SAMPLE_ROWS = 10_000
# Topic the trip messages are published to.
TRIP_TOPIC = "ride_events"


def read_trip_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the monthly trip file with its own schema."""
    return read_trip_file(spark, table_path(data_dir, "trip_records"))


def indexed_trip_schema(spark: SparkSession, data_dir: str) -> T.StructType:
    """The trip file's schema with a leading ``row_index``."""
    schema = read_trip_file(spark, table_path(data_dir, "trip_records")).schema
    return T.StructType([T.StructField(ROW_INDEX, T.LongType()), *schema.fields])


def write_indexed_csv(spark: SparkSession, data_dir: str, target: str, n: int | None = None) -> None:
    """Write the trip file (or its first ``n`` rows) as CSV with a leading row index."""
    write_csv(rows_as_text(with_row_index(spark, table_path(data_dir, "trip_records"), first=n)), target)


def convert_trip_file_to_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the whole trip file as CSV with header and row index; return it read back."""
    target = target or new_work_dir(spark, "trip_file_csv")
    write_indexed_csv(spark, data_dir, target)
    return read_csv_typed(spark, target, indexed_trip_schema(spark, data_dir))


def prepare_trip_sample(
    spark: SparkSession,
    data_dir: str,
    n: int = SAMPLE_ROWS,
    full_target: str | None = None,
    sample_target: str | None = None,
) -> DataFrame:
    """Write the trip file as CSV, then its first ``n`` rows as the replay
    sample (replacing an earlier one); return the sample read back."""
    full_target = full_target or new_work_dir(spark, "trip_file_csv")
    sample_target = sample_target or new_work_dir(spark, "trip_sample_csv")
    schema = indexed_trip_schema(spark, data_dir)
    write_indexed_csv(spark, data_dir, full_target)
    write_indexed_csv(spark, data_dir, sample_target, n)
    return read_csv_typed(spark, sample_target, schema)


def publish_trip_messages(
    spark: SparkSession, data_dir: str, n: int | None = None, target: str | None = None
) -> DataFrame:
    """One keyless JSON message per trip row, every value a string; the
    messages are written to message files and read back."""
    indexed = with_row_index(spark, table_path(data_dir, "trip_records"), first=n)
    cols = [ROW_INDEX, *TRIP_RECORD_COLUMNS]
    messages = encode_json(indexed, cols, keep=(ROW_INDEX,))
    target = target or new_work_dir(spark, "trip_messages_out")
    publish_messages(messages, target, TRIP_TOPIC)
    return spark.read.parquet(target).select(ROW_INDEX, F.col("value").cast("string").alias("value"))


def export_trips_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Export the stored trips table to CSV (header, no index, replacing the
    target), report the row count, show five rows, return the export read back.

    NULL is written as ``\\N``, an empty text as ``""`` and the text ``\\N`` with
    one more backslash, so the three stay apart when the file is read back.
    """
    stored = read_stored_trips(spark, table_path(data_dir, "stored_trips"))
    target = target or new_work_dir(spark, "trips_export_csv")
    write_csv(mark_texts(rows_as_text(stored)), target, null_mark=NULL_MARK)
    exported = unmark_texts(read_csv_typed(spark, target, stored.schema, null_mark=NULL_MARK))
    rows = exported.count()
    print(f"Exported {rows:,} trips to {target}")
    exported.show(5, truncate=False)
    return exported


def count_stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the stored trips table, and how many of them are valid."""
    stored = read_stored_trips(spark, table_path(data_dir, "stored_trips"))
    return stored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("valid")).alias("valid_rows"))


def negative_duration_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips with zero or negative duration."""
    return find_negative_durations(read_stored_trips(spark, table_path(data_dir, "stored_trips")))


def repeated_stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows written more than once, with their copy counts."""
    stored = read_stored_trips(spark, table_path(data_dir, "stored_trips"))
    return repeated_rows(stored, STORED_TRIP_COLUMNS)


def repair_trips_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the stored trips anew with one row per trip and return the new table."""
    table = table or new_work_dir(spark, "repaired_trips")
    stored = read_stored_trips(spark, table_path(data_dir, "stored_trips")).select(*STORED_TRIP_COLUMNS)
    repaired_trips(stored).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def taxi_balance_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and their running balance per zone and hour, to see where taxis run short."""
    return taxi_balance(valid_file_trips(read_trip_file(spark, table_path(data_dir, "trip_records"))))


def plan_taxi_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which spare taxis to send to a bordering zone each hour, so that most of the shortage is met."""
    neighbours = neighbouring_zones(read_zone_shapes(spark, table_path(data_dir, "zone_shapes"))).cache()
    return plan_moves(taxi_balance_by_zone_hour(spark, data_dir), neighbours)


def estimate_trip_duration(
    spark: SparkSession, data_dir: str, month: dt.date = dt.date(2024, 12, 1), held_out_days: int = 7
) -> DataFrame:
    """How long each trip of the month's last days takes, estimated at its start from the days before, beside its real duration."""
    trips = read_trip_file(spark, table_path(data_dir, "trip_records"))
    valid = valid_file_trips(trips, F.col("trip_distance").alias("planned_miles")).where("dropoff_time > pickup_time")
    return estimate_durations(valid, month, held_out_days).select(
        F.col("pickup_time").alias("tpep_pickup_datetime"),
        F.col("pulocationid").alias("PULocationID"),
        F.col("dolocationid").alias("DOLocationID"),
        "passenger_count",
        F.col("planned_miles").alias("trip_distance"),
        "trip_duration_minutes",
        "predicted_minutes",
    )


def taxi_idle_time_by_zone(spark: SparkSession, data_dir: str, max_idle_minutes: int = 60) -> DataFrame:
    """How long taxis wait in each zone between dropping off one fare and picking up the next."""
    trips = valid_file_trips(read_trip_file(spark, table_path(data_dir, "trip_records")))
    return idle_times(trips.where("dropoff_time > pickup_time"), max_idle_minutes)


def odd_fares_by_route(spark: SparkSession, data_dir: str, min_trips: int = 30) -> DataFrame:
    """Trips whose fare is far from what their route usually costs, to follow up meter faults and overcharging."""
    lookup = first_listings(read_parquet(spark, table_path(data_dir, "taxi_zones")))
    return odd_fares(read_trip_file(spark, table_path(data_dir, "trip_records")), lookup, min_trips)


def fare_percentiles_from_daily_summaries(
    spark: SparkSession, data_dir: str, first_day: str = "2024-12-01", last_day: str = "2024-12-31", table: str | None = None
) -> DataFrame:
    """Store a fare summary per day and borough, then answer percentiles for a range of days from the summaries."""
    table = table or new_work_dir(spark, "fare_summaries")
    store_fare_summaries(read_stored_trips(spark, table_path(data_dir, "stored_trips")), table)
    return fare_percentiles(spark, table, first_day, last_day)


def stray_pickup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid stored trips whose pickup lies outside the table's main month."""
    stored = read_stored_trips(spark, table_path(data_dir, "stored_trips"))
    return stray_pickups(stored, main_month(stored))


BACKFILL_COLUMNS = (
    "pickup_time",
    "dropoff_time",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "passenger_count",
    "pulocationid",
    "dolocationid",
    "trip_duration_minutes",
    "pu_zone",
    "pu_borough",
    "do_zone",
    "do_borough",
)


def valid_file_trips(trips: DataFrame, *more: Column) -> DataFrame:
    """Trips of the monthly file that pass the stream's rules on 32-bit measures, with ``more`` columns of the file."""
    typed = trips.select(
        F.col("tpep_pickup_datetime").alias("pickup_time"),
        F.col("tpep_dropoff_datetime").alias("dropoff_time"),
        F.col("trip_distance").cast("float").alias("trip_distance"),
        F.col("fare_amount").cast("float").alias("fare_amount"),
        F.col("tip_amount").cast("float").alias("tip_amount"),
        "passenger_count",
        F.col("PULocationID").cast("int").alias("pulocationid"),
        F.col("DOLocationID").cast("int").alias("dolocationid"),
        *more,
    ).withColumn("trip_duration_minutes", duration_minutes(F.col("pickup_time"), F.col("dropoff_time")))
    return typed.where(validity_verdict())


def load_name(trips: DataFrame, path: str) -> str:
    """A name for the table at ``path`` that is the same however the path is spelled."""
    files = trips.inputFiles()
    table = path.rstrip("/").rsplit("/", 1)[-1]
    # Spark reports files by their full location; the table's own folder or file is the part up to its name.
    location = min(files).rsplit(f"/{table}", 1)[0] if files else path
    return hashlib.sha256(f"{location}/{table}".encode()).hexdigest()[:16]


def backfill_trips_from_file(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append the monthly file's valid, enriched trips to a trips table.

    The table is partitioned by load, named after the file's full location.  A run
    replaces only its own load, so a rerun adds no copies and files of other
    folders stay.  Returns the rows the table holds for this load.
    """
    table = table or new_work_dir(spark, "trips_backfill")
    path = table_path(data_dir, "trip_records")
    trip_file = read_trip_file(spark, path)
    load_id = load_name(trip_file, path)
    trips = valid_file_trips(trip_file)
    lookup = zone_lookup(read_parquet(spark, table_path(data_dir, "taxi_zones")))
    enriched = add_zones(trips, lookup, F.col("pulocationid"), F.col("dolocationid"))
    rows = enriched.select(*BACKFILL_COLUMNS, F.lit(load_id).alias("load_id"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id")
        .parquet(table)
    )
    written = spark.read.schema(rows.schema).parquet(table)
    return written.where(F.col("load_id") == load_id).select(*BACKFILL_COLUMNS)
