"""Dashboard filters, metrics, tiles and markers on hand-made trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake.operators import dashboard as ops
from ridelake.plans import dashboard as jobs

VIEW_SCHEMA = (
    "pickup_time string, dropoff_time string, trip_distance float, fare_amount float, tip_amount float, "
    "passenger_count string, pulocationid int, dolocationid int, trip_duration_minutes double, valid boolean, "
    "pu_zone string, pu_borough string, do_zone string, do_borough string"
)


@pytest.fixture(scope="module")
def view(spark):
    # Made-up trips: two boroughs, a NULL borough, a repeated row and a NaN fare.
    rows = [
        ("t1", "t1", 1.0, 10.0, 1.0, "1", 1, 2, 5.0, True, "Z1", "A", "Z2", "B"),
        ("t1", "t1", 1.0, 10.0, 1.0, "1", 1, 2, 5.0, True, "Z1", "A", "Z2", "B"),
        ("t2", "t2", 3.0, 20.0, 0.0, "", 3, 1, 5.0, True, "Z3", "B", "Z1", "A"),
        ("t3", "t3", 5.0, float("nan"), 2.0, "2", None, 3, 5.0, True, None, None, "Z3", "B"),
    ]
    return spark.createDataFrame(rows, VIEW_SCHEMA)


def _metrics(df):
    return tuple(ops.trip_metrics(df).first())


def test_empty_choices_keep_everything(view):
    assert ops.filter_trips(view, [], []).count() == 4
    assert _metrics(view) == (4, pytest.approx(2.5), pytest.approx(40 / 3), pytest.approx(1.0))


def test_borough_and_zone_filters(view):
    assert ops.filter_trips(view, ["A"], []).count() == 2
    assert ops.filter_trips(view, ["A", "B"], ["Z1"]).count() == 1
    assert ops.filter_trips(view, [None], []).count() == 1
    assert ops.filter_trips(view, ["a"], []).count() == 0


def test_nothing_matches_gives_zeros(view):
    assert _metrics(ops.filter_trips(view, ["Nowhere"], [])) == (0, 0.0, 0.0, 0.0)


def test_tiles_round_half_even_on_binary_values(spark):
    df = spark.createDataFrame([(12345, 2.675, 0.125, 1234.5)], "total_trips long, avg_distance double, avg_fare double, avg_tip double")
    row = ops.metric_tiles(df).first()
    assert tuple(row) == ("12,345", "2.67 mi", "$0.12", "$1234.50")


def test_grouped_metrics_equal_single_choice(view):
    per = {r["pu_borough"]: tuple(r)[1:] for r in ops.metrics_by(view, "pu_borough").collect()}
    for borough in ["A", "B", None]:
        assert per[borough] == tuple(ops.trip_metrics(ops.filter_trips(view, [borough], [])).first())


def test_markers(spark, view):
    centroids = spark.createDataFrame(
        [(1, 40.1, -73.1), (2, 40.2, -73.2), (2, 40.25, -73.25)], "locationid int, latitude double, longitude double"
    )
    located = ops.locate_trips(view, centroids)
    # Zone 2 is listed twice, so trips ending there double; trip t2 ends in 1,
    # starts in 3 which has no centroid, and t3 has no pickup id.
    assert located.count() == 4
    markers = ops.trip_markers(located)
    assert markers.count() == 8
    labels = {r["label"] for r in markers.collect()}
    assert "Pickup Zone: Z1" in labels and "Dropoff Zone: Z2" in labels
    capped = ops.map_markers(located, limit=3).collect()
    assert sorted({r["trip_no"] for r in capped}) == [1, 2, 3]
    assert {(r["kind"], r["color"]) for r in capped} == {("pickup", None), ("dropoff", "red")}


def test_map_with_no_located_trips_is_empty(spark, view):
    centroids = spark.createDataFrame([], "locationid int, latitude double, longitude double")
    assert ops.map_markers(ops.locate_trips(view, centroids)).count() == 0


def test_map_job_limits_to_100(spark, medium_dir):
    markers = jobs.dashboard_trip_map(spark, medium_dir)
    rows = markers.collect()
    assert len(rows) == 200
    assert sorted({r["trip_no"] for r in rows}) == list(range(1, 101))
    total = jobs.trip_map_markers(spark, medium_dir).count()
    assert total == 2 * jobs.locate_trips(spark, medium_dir).count()


def test_metrics_join_is_broadcast(spark, medium_dir):
    plan = jobs.locate_trips(spark, medium_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_valid_filter_reaches_the_scan(spark, medium_dir):
    plan = jobs.dashboard_trip_view(spark, medium_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(valid), EqualTo(valid,true)]" in plan


def test_flagship_slice(spark, medium_dir):
    # Every valid trip of one borough, with a made-up second choice that matches nothing.
    boroughs = [r["pu_borough"] for r in jobs.trip_metrics_by_pickup_borough(spark, medium_dir).where(F.col("pu_borough").isNotNull()).collect()]
    chosen = boroughs[0]
    one = jobs.dashboard_trip_metrics(spark, medium_dir, [chosen, "Nowhere"]).first()
    per = jobs.trip_metrics_by_pickup_borough(spark, medium_dir).where(F.col("pu_borough") == chosen).first()
    assert one["total_trips"] == per["trips"]
    assert one["avg_fare"] == pytest.approx(per["avg_fare"])
