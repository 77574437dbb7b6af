"""Zone jobs: lookups, enrichment of the trip file, shapes and centroids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators import geometry as geo
from ridelake.operators.forecast import forecast_demand
from ridelake.operators.neighbours import neighbouring_zones as find_neighbours
from ridelake.operators.zones import add_zones, duplicate_zone_ids as find_duplicate_ids
from ridelake.operators.zones import unmatched_zone_ids as find_unmatched_ids
from ridelake.sources.tables import (
    read_parquet,
    read_trip_file,
    read_zone_shapes as read_shapes,
    table_path,
    zone_lookup,
)


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone id as integer with zone name and borough, cached for repeated joins."""
    return zone_lookup(read_parquet(spark, table_path(data_dir, "taxi_zones"))).cache()


def read_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape rows keyed by zone id with the WKT text; a missing file gives none."""
    return read_shapes(spark, table_path(data_dir, "zone_shapes"))


def _shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shapes(spark, table_path(data_dir, "zone_shapes"))


def enrich_trip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip of the monthly file with pickup and dropoff zone names."""
    trips = read_trip_file(spark, table_path(data_dir, "trip_records")).select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "PULocationID",
        "DOLocationID",
        "trip_distance",
        "fare_amount",
        "tip_amount",
    )
    lookup = zone_lookup(read_parquet(spark, table_path(data_dir, "taxi_zones")))
    return add_zones(trips, lookup, F.col("PULocationID"), F.col("DOLocationID"))


def duplicate_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids listed more than once in the lookup."""
    return find_duplicate_ids(read_parquet(spark, table_path(data_dir, "taxi_zones")))


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip zone ids of the monthly file that match no zone, per side."""
    trips = read_trip_file(spark, table_path(data_dir, "trip_records"))
    return find_unmatched_ids(trips, read_parquet(spark, table_path(data_dir, "taxi_zones")))


def trip_counts_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone id with its share of all trips."""
    trips = read_trip_file(spark, table_path(data_dir, "trip_records")).select("PULocationID")
    counts = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    # One row per zone id: a window over the whole small table is cheap.
    total = F.sum("trips").over(Window.partitionBy())
    return counts.select("PULocationID", "trips", (F.col("trips") / total).alias("share"))


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map point per zone shape (polygon centroid, or multipolygon hull centroid)."""
    return geo.zone_centroids(_shapes(spark, data_dir))


def polygon_zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The true area centroid of every zone shape, holes subtracted."""
    return geo.polygon_zone_centroids(_shapes(spark, data_dir))


def zone_convex_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convex hull corners of every multipolygon zone shape."""
    return geo.zone_convex_hulls(_shapes(spark, data_dir))


def zone_shape_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per written vertex of every readable zone shape."""
    return geo.zone_shape_vertices(_shapes(spark, data_dir))


def zone_shape_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone shapes that give no centroid, with the reason."""
    return geo.zone_shape_failures(_shapes(spark, data_dir))


def neighbouring_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which zones border each other, so that one short of taxis can be served from next door."""
    return find_neighbours(_shapes(spark, data_dir))


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, month: dt.date = dt.date(2024, 12, 1), held_out_days: int = 7
) -> DataFrame:
    """Hourly pickups per zone for the month's last days, forecast from the days before, beside what happened."""
    trips = read_trip_file(spark, table_path(data_dir, "trip_records"))
    return forecast_demand(trips, month, held_out_days)
