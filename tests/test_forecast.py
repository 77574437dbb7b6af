"""The demand forecast: complete hours, no look into held-out days, and a bounded error."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridelake.operators.forecast import forecast_demand
from ridelake.plans.zones import forecast_zone_demand

MONTH = dt.date(2024, 12, 1)
SPLIT = dt.datetime(2024, 12, 25)


@pytest.fixture(scope="module")
def trips(spark, medium_dir):
    return spark.read.parquet(f"{medium_dir}/trip_records.parquet")


def test_every_zone_has_every_hour(spark, trips, medium_dir):
    rows = forecast_zone_demand(spark, medium_dir).collect()
    known = trips.where((F.col("tpep_pickup_datetime") >= MONTH) & (F.col("tpep_pickup_datetime") < SPLIT))
    zones = {r[0] for r in known.select("PULocationID").distinct().collect()}
    hours = {SPLIT + dt.timedelta(hours=i) for i in range(168)}
    assert {(r["PULocationID"], r["pickup_hour"]) for r in rows} == {(z, h) for z in zones for h in hours}
    assert len(rows) == 168 * len(zones) and all(0 <= r["predicted_trips"] < float("inf") for r in rows)
    held_out = trips.where((F.col("tpep_pickup_datetime") >= SPLIT) & (F.col("tpep_pickup_datetime") < dt.datetime(2025, 1, 1)))
    assert sum(r["trips"] for r in rows) == held_out.where(F.col("PULocationID").isin(*zones)).count()


def test_held_out_rows_change_no_forecast(trips):
    key = lambda df: sorted((r[0], r[1], r[3]) for r in df.collect())
    changed = trips.where((F.col("tpep_pickup_datetime") < SPLIT) | (F.col("PULocationID") % 3 == 0))
    changed = changed.unionByName(changed.where(F.col("tpep_pickup_datetime") >= SPLIT))
    assert key(forecast_demand(trips, MONTH, 7)) == key(forecast_demand(changed, MONTH, 7))


def test_error_is_well_below_the_zone_means(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    trips = spark.read.parquet(f"{folder}/trip_records.parquet")
    known = trips.where((F.col("tpep_pickup_datetime") >= MONTH) & (F.col("tpep_pickup_datetime") < SPLIT))
    means = known.groupBy("PULocationID").agg((F.count(F.lit(1)) / (24 * 24)).alias("mean"))
    square = lambda c: F.avg((F.col("trips") - F.col(c)) ** 2)
    own, plain = forecast_zone_demand(spark, folder).join(means, "PULocationID").agg(square("predicted_trips"), square("mean")).first()
    assert own <= 0.65 * plain


def test_few_days_and_no_rows(spark, trips):
    """One training day, a table without trips, and a month that starts with held-out days."""
    assert forecast_demand(trips, MONTH, 30).where("predicted_trips >= 0").count() > 0
    assert forecast_demand(trips.limit(0), MONTH, 7).count() == 0
    assert forecast_demand(trips, MONTH, 31).count() == 0
