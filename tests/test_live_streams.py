"""Streams that keep state or a model: equal results for any cut into runs, late and repeated messages included."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from ridelake.sources.tables import read_zone_lookup
from ridelake.streaming import metrics
from ridelake.streaming.unique import unique_trips


@pytest.fixture(scope="module")
def messages(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/trip_messages.parquet")


@pytest.fixture(scope="module")
def zones(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/taxi_zones.parquet")


def _rows(df):
    short = lambda v: float(f"{v:.9g}") if isinstance(v, float) else v
    return Counter(tuple(short(v) for v in r) for r in df.collect())


def test_live_metrics_windows(spark, zones):
    """Made-up messages at the edges of two windows, with a NaN fare and an unknown zone."""
    value = '{{"tpep_pickup_datetime":"2024-12-01 08:00:00","tpep_dropoff_datetime":"2024-12-01 08:09:00","trip_distance":"2","fare_amount":"{}","tip_amount":"1","passenger_count":"1","PULocationID":"{}","DOLocationID":"999"}}'
    rows = [("2025-04-01 10:04:59", "10", "999"), ("2025-04-01 10:05:00", "NaN", "999"), ("2025-04-01 10:09:59.9", "30", "999")]
    made = spark.createDataFrame([(t, value.format(fare, zone)) for t, fare, zone in rows], "t string, v string")
    sent = made.select(F.col("v").cast("binary").alias("value"), F.col("t").cast("timestamp_ntz").alias("timestamp"))
    lookup = zones.select(F.col("location_id").cast("int"), "zone", "borough")
    found = sorted((str(r[0]), *r[1:]) for r in metrics.windowed_metrics(sent, lookup).collect())
    assert found == [("2025-04-01 10:00:00", None, 1, 2.0, 10.0, 1.0), ("2025-04-01 10:05:00", None, 2, 2.0, 30.0, 1.0)]
