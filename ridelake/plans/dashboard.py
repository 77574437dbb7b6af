"""Dashboard jobs over the stored trips table.

``boroughs`` and ``dropoff_zones`` are the dashboard's two choices: lists of
texts, empty meaning no filter, a None entry matching NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import dashboard as ops
from ridelake.operators.geometry import zone_centroids
from ridelake.sources.tables import read_stored_trips, read_trip_file, read_zone_shapes, table_path

Choices = Sequence[str | None]

LOCATED_COLUMNS = (
    "pickup_time",
    "dropoff_time",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "pulocationid",
    "dolocationid",
    "pu_zone",
    "do_zone",
    "pu_latitude",
    "pu_longitude",
    "do_latitude",
    "do_longitude",
)


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.trip_view(read_stored_trips(spark, table_path(data_dir, "stored_trips")))


def dashboard_trip_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid stored trips with raw time texts and integer zone ids."""
    return _view(spark, data_dir)


def dashboard_trip_listing(
    spark: SparkSession, data_dir: str, boroughs: Choices = (), dropoff_zones: Choices = ()
) -> DataFrame:
    """The trips the dashboard lists for the chosen boroughs and dropoff zones."""
    return ops.filter_trips(_view(spark, data_dir), boroughs, dropoff_zones)


def dashboard_trip_metrics(
    spark: SparkSession, data_dir: str, boroughs: Choices = (), dropoff_zones: Choices = ()
) -> DataFrame:
    """Trip count and mean distance, fare and tip of the listed trips."""
    return ops.trip_metrics(dashboard_trip_listing(spark, data_dir, boroughs, dropoff_zones))


def dashboard_metric_tiles(
    spark: SparkSession, data_dir: str, boroughs: Choices = (), dropoff_zones: Choices = ()
) -> DataFrame:
    """The four headline numbers as display texts."""
    return ops.metric_tiles(dashboard_trip_metrics(spark, data_dir, boroughs, dropoff_zones))


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup borough and dropoff zone choices."""
    return ops.filter_options(_view(spark, data_dir))


def _centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_centroids(read_zone_shapes(spark, table_path(data_dir, "zone_shapes")))


def locate_trips(
    spark: SparkSession, data_dir: str, boroughs: Choices = (), dropoff_zones: Choices = ()
) -> DataFrame:
    """Listed trips with pickup and dropoff centroids, located at both ends."""
    listed = dashboard_trip_listing(spark, data_dir, boroughs, dropoff_zones)
    return ops.locate_trips(listed, _centroids(spark, data_dir)).select(*LOCATED_COLUMNS)


def dashboard_trip_map(
    spark: SparkSession,
    data_dir: str,
    boroughs: Choices = (),
    dropoff_zones: Choices = (),
    limit: int = ops.MAP_TRIP_LIMIT,
) -> DataFrame:
    """Pickup and dropoff markers for up to ``limit`` located trips."""
    located = locate_trips(spark, data_dir, boroughs, dropoff_zones)
    return ops.map_markers(located, limit)


def trip_map_markers(
    spark: SparkSession, data_dir: str, boroughs: Choices = (), dropoff_zones: Choices = ()
) -> DataFrame:
    """Pickup and dropoff markers for every located trip (for tiles and heat maps)."""
    return ops.trip_markers(locate_trips(spark, data_dir, boroughs, dropoff_zones))


def trip_metrics_by_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard metrics for every pickup borough choice."""
    return ops.metrics_by(_view(spark, data_dir), "pu_borough")


def trip_metrics_by_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard metrics for every dropoff zone choice."""
    return ops.metrics_by(_view(spark, data_dir), "do_zone")


def zone_pair_trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard metrics for every pickup zone and dropoff zone pair."""
    return ops.metrics_by(_view(spark, data_dir), "pu_zone", "do_zone")


def trip_metrics_by_pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard metrics per pickup hour of day (parsed pickup time)."""
    stored = read_stored_trips(spark, table_path(data_dir, "stored_trips"))
    valid = stored.where(F.col("valid")).withColumn("pickup_hour", F.hour("pickup_time"))
    return ops.metrics_by(valid, "pickup_hour")


def trip_metrics_by_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard metrics per pickup calendar day of valid stored trips."""
    return ops.metrics_by_pickup_date(read_stored_trips(spark, table_path(data_dir, "stored_trips")))


def trip_metrics_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare, mean tip and the share of tipped trips per payment
    type of the monthly file (card tips are recorded, cash tips mostly not)."""
    trips = read_trip_file(spark, table_path(data_dir, "trip_records"))
    return ops.metrics_by_payment_type(trips)
