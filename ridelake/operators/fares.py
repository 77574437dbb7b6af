"""Fares that stand out on their route, and daily fare summaries for percentiles of any range of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators.joins import bounded_broadcast

MIN_ROUTE_TRIPS = 30
# How many deviations from the typical fare are odd, and the smallest deviation in dollars.
ODD_DEVIATIONS = 10
LEAST_DEVIATION = 1

# Size of a fare sketch: ranks are then right to about a tenth of a percent.
SKETCH_SIZE = 4096
PERCENTILES = (10, 50, 90, 99)


def _typical(counts: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    """Per group the median of ``value`` over its ``n`` rows each, and the group's ``compared`` rows.

    Equal values are counted first, so a group is as large as its number of distinct values.
    """
    distinct = counts.groupBy(*keys, value.alias("_v")).agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys)
    ranked = distinct.withColumns({"_upto": F.sum("n").over(group.orderBy("_v")), "_all": F.sum("n").over(group)})
    middle = [F.min(F.when(2 * F.col("_upto") >= F.col("_all"), F.col("_v"))), F.min(F.when(2 * F.col("_upto") > F.col("_all"), F.col("_v")))]
    return ranked.groupBy(*keys).agg(((middle[0] + middle[1]) / 2).cast("decimal(38,8)").alias(name), F.max("_all").alias("compared"))


def _usual_fares(counts: DataFrame, keys: list[str], basis: str) -> DataFrame:
    """Per group its typical fare, the typical distance from it and the number of trips."""
    typical = _typical(counts, keys, F.col("fare"), "typical_fare")
    away = F.abs(F.col("fare") - F.col("typical_fare"))
    deviation = _typical(counts.join(typical.drop("compared"), keys), keys, away, "deviation").drop("compared")
    least = F.greatest("deviation", F.lit(LEAST_DEVIATION).cast("decimal(38,8)"))
    return typical.join(deviation, keys).withColumns({"deviation": least, "basis": F.lit(basis)})


def odd_fares(trips: DataFrame, lookup: DataFrame, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    """Trips whose fare is more than ten deviations from what their route usually costs.

    Median and median deviation are hardly moved by the odd fares themselves.  A
    route with fewer than ``min_trips`` trips borrows those of all trips between its
    boroughs.  ``lookup`` has one row per zone id; zones without a borough form one.
    Fares are compared as decimals.
    """
    fare = F.least(F.col("fare_amount"), F.lit(1e20)).cast("decimal(28,6)")
    sound = trips.where((F.col("fare_amount") > 0) & (F.col("fare_amount") < float("inf"))).withColumn("fare", fare)
    route, pair = ["PULocationID", "DOLocationID"], ["_from", "_to"]
    counts = sound.groupBy(*route, "fare").agg(F.count(F.lit(1)).alias("n"))
    # A named borough can't equal the mark of a missing one.
    names = bounded_broadcast(lookup.select("location_id", F.concat(F.lit("="), "borough").alias("_b")))
    for zone, side in zip(route, pair, strict=True):
        named = names.select(F.col("location_id").alias(zone), F.col("_b").alias(side))
        counts = counts.join(named, zone, "left").withColumn(side, F.coalesce(side, F.lit("")))
    own = _usual_fares(counts, route, "route").where(F.col("compared") >= min_trips)
    rare = counts.join(own.select(*route), route, "left_anti")
    usual = ["basis", "compared", "typical_fare", "deviation"]
    columns = [*route, "fare", *usual]
    compared = counts.join(own, route).select(*columns).unionByName(rare.join(_usual_fares(counts, pair, "borough"), pair).select(*columns))
    odd = compared.where(F.abs(F.col("fare") - F.col("typical_fare")) > ODD_DEVIATIONS * F.col("deviation"))
    return sound.join(odd, [*route, "fare"]).select(
        "tpep_pickup_datetime",
        *route,
        "fare_amount",
        "basis",
        F.col("compared").cast("long").alias("compared_trips"),
        F.col("typical_fare").cast("double").alias("typical_fare"),
        F.col("deviation").cast("double").alias("deviation"),
    )


def store_fare_summaries(stored: DataFrame, table: str) -> None:
    """Write a fare sketch for each pickup day and borough of the valid trips given.

    Only the days that occur are written, each replacing its earlier summary, so a new
    day is added from its own trips.
    """
    fare = F.col("fare_amount").cast("double")
    rows = stored.where(F.col("valid") & F.col("pickup_time").isNotNull() & ~F.isnan(fare))
    days = rows.groupBy(F.to_date("pickup_time").alias("day"), "pu_borough")
    summaries = days.agg(F.count(F.lit(1)).alias("trips"), F.kll_sketch_agg_double(fare, SKETCH_SIZE).alias("fares"))
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table)


def fare_percentiles(spark: SparkSession, table: str, first_day: str, last_day: str) -> DataFrame:
    """Trips and approximate fare percentiles per pickup borough from ``first_day`` to ``last_day``, from summaries alone."""
    schema = "pu_borough string, trips long, fares binary, day date"
    days = spark.read.schema(schema).parquet(table).where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    merged = days.groupBy("pu_borough").agg(F.sum("trips").alias("trips"), F.kll_merge_agg_double("fares").alias("_s"))
    values = [F.kll_sketch_get_quantile_double("_s", F.lit(p / 100)).alias(f"fare_p{p}") for p in PERCENTILES]
    return merged.select("pu_borough", "trips", *values)
