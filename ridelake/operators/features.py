"""Feature tables for the tip and fare models.

Training rows, calendar features, the pickup borough dummy encoding, the
seeded train/test split, standardization statistics and class weights.  All
of them are DataFrame transforms; statistics are one aggregation each, never
a collect of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.calendar import (
    WEEKEND_DAYS,
    day_of_week_from_monday,
    day_of_week_from_sunday,
    is_night,
    is_weekend,
    pickup_hour,
    pickup_month,
)
from ridelake.functions.parsing import text_to_double, text_to_int
from ridelake.operators.quality import number_copies

BOROUGH_PREFIX = "pu_borough_"
TIP_BASE_FEATURES = (
    "fare_amount",
    "trip_distance",
    "trip_duration_minutes",
    "pickup_hour",
    "day_of_week",
    "is_weekend",
    "is_night",
)
FARE_FEATURES = (
    "trip_distance",
    "trip_duration_minutes",
    "pulocationid",
    "dolocationid",
    "passenger_count",
    "pickup_hour",
    "pickup_dayofweek",
    "pickup_month",
)
# Seed and test share of the train/test split.
SPLIT_SEED = 42
TEST_FRACTION = 0.2


def tip_training_rows(stored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stored trips with positive fare, distance and duration (NULL drops),
    with pickup hour, Sunday-0 weekday, tip label and pickup borough, after
    the ``keep`` columns."""
    rows = stored.where(
        (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0) & (F.col("trip_duration_minutes") > 0)
    )
    return rows.select(
        *keep,
        "fare_amount",
        "trip_distance",
        "trip_duration_minutes",
        pickup_hour(F.col("pickup_time")).alias("pickup_hour"),
        day_of_week_from_sunday(F.col("pickup_time")).alias("day_of_week"),
        F.when(F.col("tip_amount") > 0, 1).otherwise(0).alias("will_tip"),
        "pu_borough",
    )


def tip_rate_by_borough(training_rows: DataFrame) -> DataFrame:
    """Share of tipped trips per pickup borough (NULL its own group)."""
    return (
        training_rows.groupBy("pu_borough")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("will_tip").cast("long").alias("tipped"))
        .select("pu_borough", "trips", "tipped", (F.col("tipped") / F.col("trips")).alias("tip_rate"))
    )


def calendar_features(stored: DataFrame, weekend_days=WEEKEND_DAYS) -> DataFrame:
    """Calendar features of every distinct non-NULL pickup time."""
    times = stored.select("pickup_time").where(F.col("pickup_time").isNotNull()).distinct()
    ts = F.col("pickup_time")
    return times.select(
        "pickup_time",
        pickup_hour(ts).alias("pickup_hour"),
        day_of_week_from_sunday(ts).alias("day_of_week"),
        day_of_week_from_monday(ts).alias("pickup_dayofweek"),
        pickup_month(ts).alias("pickup_month"),
        is_weekend(day_of_week_from_sunday(ts), weekend_days).alias("is_weekend"),
        is_night(pickup_hour(ts)).alias("is_night"),
    )


def borough_encoding(training_rows: DataFrame) -> DataFrame:
    """The dummy encoding of the pickup borough, with row counts.

    Distinct non-NULL boroughs are sorted by code point; the first gets no
    indicator (NULL), every other one ``pu_borough_<name>``.  NULL gets none.
    """
    counts = training_rows.groupBy("pu_borough").agg(F.count(F.lit(1)).alias("rows"))
    # One row per borough: a window over the whole small table is cheap.
    joined = counts.withColumn("_first", F.min("pu_borough").over(Window.partitionBy()))
    indicator = F.when(
        F.col("pu_borough").isNotNull() & (F.col("pu_borough") != F.col("_first")),
        F.concat(F.lit(BOROUGH_PREFIX), F.col("pu_borough")),
    )
    return joined.select("pu_borough", indicator.alias("indicator"), F.col("rows").cast("long"))


def borough_vocabulary(training_rows: DataFrame) -> list[str]:
    """The boroughs that get an indicator, sorted by code point.

    The vocabulary is the distinct values of one low-cardinality column (a
    city has a handful of boroughs); it is brought to the driver to name the
    model's feature columns.
    """
    names = (
        training_rows.where(F.col("pu_borough").isNotNull())
        .select("pu_borough")
        .distinct()
        .orderBy("pu_borough")
        .collect()
    )
    values = sorted((r[0] for r in names), key=lambda s: s.encode("utf-8"))
    return values[1:]


def indicator_name(borough: str) -> str:
    return BOROUGH_PREFIX + borough


def borough_indicator_map(boroughs: Sequence[str]) -> Column:
    """map<string,int> of every indicator to 1 for the row's borough, else 0."""
    entries = []
    for b in boroughs:
        entries.append(F.lit(indicator_name(b)))
        entries.append(F.when(F.col("pu_borough") == b, 1).otherwise(0))
    if not entries:
        return F.create_map().cast("map<string,int>")
    return F.create_map(*entries)


def tip_features(training_rows: DataFrame, boroughs: Sequence[str], weekend_days=WEEKEND_DAYS) -> DataFrame:
    """Training rows with weekend and night flags and the borough indicator map."""
    return training_rows.select(
        "fare_amount",
        "trip_distance",
        "trip_duration_minutes",
        "pickup_hour",
        "day_of_week",
        is_weekend(F.col("day_of_week"), weekend_days).alias("is_weekend"),
        is_night(F.col("pickup_hour")).alias("is_night"),
        borough_indicator_map(boroughs).alias("borough_indicators"),
        "will_tip",
    )


def expand_indicators(features: DataFrame, boroughs: Sequence[str]) -> DataFrame:
    """One int column per borough indicator, taken from the indicator map."""
    return features.withColumns(
        {indicator_name(b): F.col("borough_indicators")[indicator_name(b)] for b in boroughs}
    )


def fare_features(stored: DataFrame) -> DataFrame:
    """Every stored trip as fare model features, the fare as label."""
    ts = F.col("pickup_time")
    return stored.select(
        F.col("trip_distance").cast("double").alias("trip_distance"),
        "trip_duration_minutes",
        text_to_int(F.col("pulocationid")).alias("pulocationid"),
        text_to_int(F.col("dolocationid")).alias("dolocationid"),
        text_to_double(F.col("passenger_count")).alias("passenger_count"),
        pickup_hour(ts).alias("pickup_hour"),
        day_of_week_from_monday(ts).alias("pickup_dayofweek"),
        pickup_month(ts).alias("pickup_month"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
    )


def split_train_test(
    rows: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """``rows`` with ``is_test``: a seeded, repeatable ~``test_fraction`` split.

    A row's part follows from a hash of the seed, its content and its copy
    number among identical rows, so it does not depend on partitioning or
    order, repeated rows may fall in different parts, and a row repeated
    very often is still split in the right proportion.
    """
    cols = rows.columns
    numbered = number_copies(rows, cols, "_copy")
    bucket = F.pmod(F.xxhash64(F.lit(seed), *cols, F.col("_copy")), F.lit(1_000_000))
    return numbered.withColumn("is_test", bucket < int(round(test_fraction * 1_000_000))).drop("_copy")


def quoted(name: str) -> str:
    """A column name that may hold dots or backticks, for ``F.col`` and SQL."""
    return "`" + name.replace("`", "``") + "`"


def feature_scaling(features: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per feature mean and population standard deviation (1 when it is 0)."""
    aggs = []
    for n in names:
        # NaN measures say nothing about the spread.
        value = F.nanvl(F.col(quoted(n)).cast("double"), F.lit(None))
        aggs.append(F.avg(value).alias(f"{n}__mean"))
        aggs.append(F.stddev_pop(value).alias(f"{n}__std"))
    wide = features.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("feature"),
                        F.col(quoted(f"{n}__mean")).alias("mean"),
                        F.when(F.coalesce(F.col(quoted(f"{n}__std")), F.lit(0.0)) == 0, 1.0)
                        .otherwise(F.col(quoted(f"{n}__std")))
                        .alias("scale"),
                    )
                    for n in names
                ]
            )
        )
    )


def class_weights(labelled: DataFrame, label: str = "will_tip") -> DataFrame:
    """Balanced class weights ``n / (k * rows)`` per label value present."""
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class: a window over the whole small table is cheap.
    everything = Window.partitionBy()
    totals = counts.withColumns(
        {"_n": F.sum("rows").over(everything), "_k": F.count(F.lit(1)).over(everything)}
    )
    return totals.select(
        F.col(label),
        F.col("rows").cast("long"),
        (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight"),
    )
