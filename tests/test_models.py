"""Features, split and models: properties and held-out quality."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake.operators import features as feat
from ridelake.plans import models as jobs


def test_calendar_numberings(spark):
    from datetime import datetime

    # Made-up pickup times: Sunday, Monday, Friday and Saturday.
    times = [
        (datetime(2024, 12, 1, 0, 0, 0),),
        (datetime(2024, 12, 2, 5, 59, 59),),
        (datetime(2024, 12, 6, 6, 0, 0),),
        (datetime(2024, 12, 7, 23, 59, 59),),
    ]
    df = spark.createDataFrame(times, "pickup_time timestamp_ntz")
    got = sorted(tuple(r)[1:] for r in feat.calendar_features(df).collect())
    assert got == sorted([(0, 0, 6, 12, 0, 1), (5, 1, 0, 12, 0, 1), (6, 5, 4, 12, 1, 0), (23, 6, 5, 12, 1, 0)])


def test_borough_encoding_drops_first_and_null(spark):
    rows = [(1.0, 1.0, 1.0, 1, 1, 1, b) for b in ["b", "a", "c", None, "a"]]
    df = spark.createDataFrame(rows, "fare_amount double, trip_distance double, trip_duration_minutes double, pickup_hour int, day_of_week int, will_tip int, pu_borough string")
    enc = {r["pu_borough"]: (r["indicator"], r["rows"]) for r in feat.borough_encoding(df).collect()}
    assert enc == {"a": (None, 2), "b": ("pu_borough_b", 1), "c": ("pu_borough_c", 1), None: (None, 1)}
    vocab = feat.borough_vocabulary(df)
    assert vocab == ["b", "c"]
    maps = [r["borough_indicators"] for r in feat.tip_features(df, vocab).collect()]
    assert maps[0] == {"pu_borough_b": 1, "pu_borough_c": 0}
    assert maps[1] == {"pu_borough_b": 0, "pu_borough_c": 0}


def test_split_is_repeatable_and_near_twenty_percent(spark, medium_dir):
    rows = jobs.split_trips_train_test(spark, medium_dir)
    n = rows.count()
    share = rows.where("is_test").count() / n
    assert abs(share - 0.2) < 0.01
    again = jobs.split_trips_train_test(spark, medium_dir)
    assert rows.where("is_test").exceptAll(again.where("is_test")).count() == 0
    other = jobs.split_trips_train_test(spark, medium_dir, seed=7)
    assert rows.where("is_test").exceptAll(other.where("is_test")).count() > 0


def test_split_ignores_partitioning(spark, medium_dir):
    base = jobs.tip_training_rows(spark, medium_dir)
    a = feat.split_train_test(base.repartition(3)).where("is_test")
    b = feat.split_train_test(base.repartition(11).orderBy(F.rand(5))).where("is_test")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_split_spreads_a_hot_repeated_row(spark):
    # Made-up rows: one row repeated 5,000 times must still split about 80/20.
    df = spark.range(5000).select(F.lit(1.0).alias("x"), F.lit("same").alias("y")).repartition(7)
    share = feat.split_train_test(df).where("is_test").count() / 5000
    assert abs(share - 0.2) < 0.02


def test_number_copies_counts_each_group(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("a",)], "k string").repartition(3)
    got = sorted(tuple(r) for r in feat.number_copies(df, ["k"], "i").collect())
    assert got == [("a", 0), ("a", 1), ("a", 2), ("b", 0)]


def test_training_partitions_follow_the_rows(spark):
    from ridelake.operators.partitions import size_for_training

    rows = spark.range(20_000)
    sizes = {size_for_training(rows.repartition(k), 20_000).rdd.getNumPartitions() for k in (1, 3, 40)}
    assert sizes == {4}


def test_training_partitions_of_large_tables_stay_small(spark):
    from ridelake.operators.partitions import size_for_training

    assert size_for_training(spark.range(10), 20_000_000).rdd.getNumPartitions() == 80


def test_scaling_and_weights(spark, medium_dir):
    scaling = {r["feature"]: (r["mean"], r["scale"]) for r in jobs.tip_feature_scaling(spark, medium_dir).collect()}
    assert scaling["is_weekend"][1] > 0
    weights = jobs.tip_class_weights(spark, medium_dir).collect()
    n = sum(r["rows"] for r in weights)
    for r in weights:
        assert r["rows"] * r["weight"] == pytest.approx(n / len(weights))


@pytest.fixture(scope="module")
def tip_run(spark, small_dir, tmp_path_factory):
    return jobs.fit_tip_run(spark, small_dir, str(tmp_path_factory.mktemp("tip_model")))


def test_forests_keep_no_copy_of_every_rows_nodes(spark, small_dir, tip_run):
    fare_model = jobs.fit_fare_run(spark, small_dir)[0]
    assert not tip_run.model.forest.getCacheNodeIds()
    assert not fare_model.forest.getCacheNodeIds()


def test_scaling_takes_dotted_names_and_skips_nan(spark):
    from ridelake.operators.features import feature_scaling

    rows = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),)], "x double").toDF("pu_borough_St. B")
    (row,) = feature_scaling(rows, ["pu_borough_St. B"]).collect()
    assert (row["feature"], row["mean"], row["scale"]) == ("pu_borough_St. B", 2.0, 1.0)
