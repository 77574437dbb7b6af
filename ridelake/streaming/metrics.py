"""The dashboard's metrics, kept current from the trip stream.

Spark keeps one running aggregate per window of send time and pickup borough.
There is no watermark: a late message still counts, and the state has only a few
rows per window.  Each micro-batch stores the groups that it changed; the newest
row of a group holds its present values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.parsing import text_to_zone_id
from ridelake.functions.stats import grouped_trip_metric_aggregates
from ridelake.operators.ingest import flagged_trips, valid_branch
from ridelake.operators.zones import add_zones
from ridelake.streaming.ingest import BATCH_ID

WINDOW = "5 minutes"
GROUP = ("window_start", "pu_borough")
METRICS = ("trips", "avg_distance", "avg_fare", "avg_tip")
# A few rows per window: few state stores keep micro-batches short.
STATE_PARTITIONS = 8


def windowed_metrics(messages: DataFrame, lookup: DataFrame, window: str = WINDOW) -> DataFrame:
    """Trips and mean distance, fare and tip per window of send time and pickup borough.

    Counts the rows that the ingest stores: valid trips, once per listing of
    their zones in ``lookup``.  Works on a stream and on a table of messages.
    """
    sent = messages.select("value", F.col("timestamp").cast("timestamp_ntz").alias("sent_time"))
    valid = valid_branch(flagged_trips(sent, keep=("sent_time",)))
    ids = [text_to_zone_id(F.col(c)) for c in ("pulocationid", "dolocationid")]
    stored = add_zones(valid, lookup, *ids, broadcast_lookup=False)
    grouped = stored.groupBy(F.window("sent_time", window).alias("_w"), "pu_borough").agg(*grouped_trip_metric_aggregates())
    return grouped.select(F.col("_w.start").alias("window_start"), "pu_borough", *METRICS)


def current_metrics(spark: SparkSession, table: str) -> DataFrame:
    """The present value of every group that the stream has stored in ``table``."""
    newest = F.max_by(F.struct(*METRICS), F.col(BATCH_ID)).alias("_m")
    return spark.read.parquet(table).groupBy(*GROUP).agg(newest).select(*GROUP, "_m.*")
