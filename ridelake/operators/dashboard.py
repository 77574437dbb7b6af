"""The dashboard's tables: trip view, filters, metrics, tiles and map points.

Everything here is a lazy DataFrame over the stored trips; nothing is
collected.  Metrics are one aggregation with map-side combining, so a hot
pickup zone or borough costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.formatting import count_text, dollars_text, marker_label, miles_text
from ridelake.functions.parsing import text_to_int
from ridelake.functions.stats import grouped_trip_metric_aggregates, mean_or_zero, trip_metric_aggregates
from ridelake.operators.joins import bounded_broadcast

# How many located trips the dashboard map draws.
MAP_TRIP_LIMIT = 100

TRIP_VIEW_COLUMNS = (
    "pickup_time",
    "dropoff_time",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "passenger_count",
    "pulocationid",
    "dolocationid",
    "trip_duration_minutes",
    "valid",
    "pu_zone",
    "pu_borough",
    "do_zone",
    "do_borough",
)


def trip_view(stored: DataFrame) -> DataFrame:
    """Valid stored trips with the raw time texts as pickup and dropoff times
    and the zone ids read as integers (other text gives NULL)."""
    return stored.where(F.col("valid")).select(
        F.col("tpep_pickup_datetime").alias("pickup_time"),
        F.col("tpep_dropoff_datetime").alias("dropoff_time"),
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "passenger_count",
        text_to_int(F.col("pulocationid")).alias("pulocationid"),
        text_to_int(F.col("dolocationid")).alias("dolocationid"),
        "trip_duration_minutes",
        "valid",
        "pu_zone",
        "pu_borough",
        "do_zone",
        "do_borough",
    )


def choice_filter(column: Column, choices: Sequence[str | None] | None) -> Column | None:
    """A predicate keeping rows whose value is one of ``choices``.

    An empty choice keeps everything (None is returned, so no filter is
    planned).  A None among the choices matches NULL values.  Equality is
    exact text equality.
    """
    if not choices:
        return None
    values = [c for c in choices if c is not None]
    predicate = column.isin(values) if values else F.lit(False)
    if any(c is None for c in choices):
        predicate = predicate | column.isNull()
    return predicate


def filter_trips(
    view: DataFrame,
    boroughs: Sequence[str | None] | None = (),
    dropoff_zones: Sequence[str | None] | None = (),
) -> DataFrame:
    """Trips starting in one of ``boroughs`` and ending in one of ``dropoff_zones``."""
    out = view
    for predicate in (
        choice_filter(F.col("pu_borough"), boroughs),
        choice_filter(F.col("do_zone"), dropoff_zones),
    ):
        if predicate is not None:
            out = out.where(predicate)
    return out


def trip_metrics(trips: DataFrame) -> DataFrame:
    """One row: trip count and mean distance, fare and tip (0 when empty)."""
    return trips.agg(*trip_metric_aggregates())


def metric_tiles(metrics: DataFrame) -> DataFrame:
    """The four headline numbers as display texts."""
    return metrics.select(
        count_text(F.col("total_trips")).alias("total_trips"),
        miles_text(F.col("avg_distance")).alias("avg_distance"),
        dollars_text(F.col("avg_fare")).alias("avg_fare"),
        dollars_text(F.col("avg_tip")).alias("avg_tip"),
    )


def metrics_by(trips: DataFrame, *keys: str) -> DataFrame:
    """Trip count and means per group; NULL is a group of its own."""
    return trips.groupBy(*keys).agg(*grouped_trip_metric_aggregates())


def filter_options(view: DataFrame) -> DataFrame:
    """Distinct pickup boroughs and distinct dropoff zones of the whole view."""
    pairs = view.select(
        F.inline(
            F.array(
                F.struct(F.lit("pickup_borough").alias("kind"), F.col("pu_borough").alias("value")),
                F.struct(F.lit("dropoff_zone").alias("kind"), F.col("do_zone").alias("value")),
            )
        )
    )
    return pairs.distinct()


def locate_trips(trips: DataFrame, centroids: DataFrame) -> DataFrame:
    """Attach pickup and dropoff centroids; keep trips located at both ends.

    ``centroids`` has ``locationid``, ``latitude`` and ``longitude``, one row
    per shape row, so a zone id listed twice gives the trip twice.
    """
    points = bounded_broadcast(centroids.select("locationid", "latitude", "longitude"))
    # Both ends join the same projection of the centroids, so Spark
    # broadcasts it once and reuses it for the second join.
    pu = trips.join(points, F.col("pulocationid") == points["locationid"], "left")
    pu = pu.withColumnsRenamed({"latitude": "pu_latitude", "longitude": "pu_longitude"}).drop("locationid")
    located = pu.join(points, F.col("dolocationid") == points["locationid"], "left")
    located = located.withColumnsRenamed({"latitude": "do_latitude", "longitude": "do_longitude"}).drop("locationid")
    return located.dropna(subset=["pu_latitude", "pu_longitude", "do_latitude", "do_longitude"])


def _markers(located: DataFrame, *extra: str) -> DataFrame:
    return located.select(
        *extra,
        F.inline(
            F.array(
                F.struct(
                    F.lit("pickup").alias("kind"),
                    F.col("pu_latitude").alias("latitude"),
                    F.col("pu_longitude").alias("longitude"),
                    marker_label("Pickup Zone: ", F.col("pu_zone")).alias("label"),
                    F.lit(None).cast("string").alias("color"),
                ),
                F.struct(
                    F.lit("dropoff").alias("kind"),
                    F.col("do_latitude").alias("latitude"),
                    F.col("do_longitude").alias("longitude"),
                    marker_label("Dropoff Zone: ", F.col("do_zone")).alias("label"),
                    F.lit("red").alias("color"),
                ),
            )
        ),
    )


def trip_markers(located: DataFrame) -> DataFrame:
    """Two map points per located trip: pickup (default colour) and dropoff (red)."""
    return _markers(located)


def map_markers(located: DataFrame, limit: int = MAP_TRIP_LIMIT) -> DataFrame:
    """Markers for at most ``limit`` located trips, numbered 1 to ``limit``.

    The trips are the ``limit`` smallest by a hash of their content, a
    top-k that each task computes locally before one small merge, so the
    choice is stable from run to run and spread over the map.
    """
    content = [c for c in located.columns]
    keyed = located.withColumn("_k", F.xxhash64(*content))
    top = keyed.orderBy("_k", *content).limit(limit)
    numbered = top.withColumn(
        "trip_no", F.row_number().over(Window.orderBy("_k", *content)).cast("int")
    )
    return _markers(numbered, "trip_no")


def metrics_by_pickup_date(stored: DataFrame) -> DataFrame:
    """The dashboard metrics per pickup calendar day of valid stored trips."""
    valid = stored.where(F.col("valid")).withColumn("pickup_date", F.to_date("pickup_time"))
    return metrics_by(valid, "pickup_date")


def metrics_by_payment_type(trips: DataFrame) -> DataFrame:
    """Per payment type: trips, mean fare and tip (NaN and NULL left out, 0
    when none) and the share of trips with a positive tip."""
    return trips.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        mean_or_zero(F.col("fare_amount")).alias("avg_fare"),
        mean_or_zero(F.col("tip_amount")).alias("avg_tip"),
        (F.count_if(F.col("tip_amount") > 0) / F.count(F.lit(1))).alias("tip_rate"),
    )
