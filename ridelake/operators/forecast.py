"""Hourly demand per zone: a seasonal forecast with shrinkage, checked on held-out days.

A zone's forecast for an hour of the week blends what the zone itself had in that
hour with what its mean demand and the city's weekly pattern suggest.  Busy zones
follow their own pattern, quiet ones the city's.  How much weight the city's pattern
gets is chosen by forecasting the last training days from the days before them.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weights of the city's pattern, in weeks of the zone's own demand.
PRIOR_WEEKS = (0.5, 2.0, 8.0, 32.0, 128.0, 1e6)


def _week_hour(time: Column) -> Column:
    return F.weekday(time) * 24 + F.hour(time)


def _hours(first: dt.date, end: dt.date) -> Column:
    """Every clock hour from the start of ``first`` up to the start of ``end``."""
    start, stop = (F.lit(d.isoformat()).cast("timestamp_ntz") for d in (first, end))
    hour = F.expr("INTERVAL 1 HOUR")
    return F.explode(F.sequence(start, stop - hour, hour))


def hourly_demand(trips: DataFrame) -> DataFrame:
    """``(zone, hour, trips)`` for every zone and clock hour with pickups."""
    parts = [part("tpep_pickup_datetime") for part in (F.year, F.month, F.day, F.hour)]
    hour = F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))
    return trips.groupBy(F.col("PULocationID").alias("zone"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips"))


def _between(demand: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    start, stop = (F.lit(d.isoformat()).cast("timestamp_ntz") for d in (first, end))
    return demand.where((F.col("hour") >= start) & (F.col("hour") < stop))


def seasonal_forecast(demand: DataFrame, first: dt.date, split: dt.date, end: dt.date, prior_weeks: tuple[float, ...]) -> DataFrame:
    """``(zone, hour, trips, forecasts)`` for each hour from ``split`` up to ``end`` and each zone with earlier demand.

    ``forecasts`` has one value per weight and follows from the days ``first`` up
    to ``split`` alone; ``trips`` is what happened, 0 if nothing did.
    """
    days = [first + dt.timedelta(days=i) for i in range((split - first).days)]
    seen = Counter(day.weekday() for day in days)
    weeks = F.element_at(F.array(*[F.lit(float(seen[d])) for d in range(7)]), F.weekday("hour") + 1)
    known = _between(demand, first, split)
    own = known.groupBy("zone", _week_hour(F.col("hour")).alias("slot")).agg(F.sum("trips").alias("own"))
    zones = own.groupBy("zone").agg((F.sum("own") / (24 * len(days))).alias("mean"))
    # The city's pattern has one row per hour of the week.
    city = own.groupBy("slot").agg(F.sum("own").alias("city"))
    city = city.withColumn("city_mean", F.sum("city").over(Window.partitionBy()) / (24 * len(days)))
    grid = zones.select("zone", "mean", _hours(split, end).alias("hour")).withColumn("slot", _week_hour(F.col("hour")))
    placed = grid.join(own, ["zone", "slot"], "left").join(F.broadcast(city), "slot", "left")
    # An hour of the week that no training day had counts as an average one.
    pattern = F.when(weeks > 0, F.coalesce(F.try_divide("city", weeks * F.col("city_mean")), F.lit(0.0))).otherwise(1.0)
    forecasts = [(F.coalesce("own", F.lit(0)) + w * F.col("mean") * pattern) / (weeks + w) for w in prior_weeks]
    return placed.join(_between(demand, split, end), ["zone", "hour"], "left").select(
        "zone", "hour", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), F.array(*forecasts).alias("forecasts")
    )


def best_prior(demand: DataFrame, first: dt.date, split: dt.date, test_days: int) -> float:
    """The weight with the least squared error on the last ``test_days`` before ``split``."""
    days = min(test_days, (split - first).days // 2)
    if days < 1:
        return PRIOR_WEEKS[-1]
    earlier = split - dt.timedelta(days=days)
    tried = seasonal_forecast(demand, first, earlier, split, PRIOR_WEEKS)
    errors = [F.avg((F.col("forecasts")[i] - F.col("trips")) ** 2) for i in range(len(PRIOR_WEEKS))]
    found = tried.agg(F.array(*errors).alias("errors")).first()["errors"]
    return min(zip(found, PRIOR_WEEKS, strict=True))[1] if found[0] is not None else PRIOR_WEEKS[-1]


def forecast_demand(trips: DataFrame, month: dt.date, held_out_days: int) -> DataFrame:
    """Forecast and actual pickups per zone and hour of the month's last ``held_out_days``.

    ``trips`` has ``PULocationID`` and ``tpep_pickup_datetime``.  Every zone with
    a trip on the earlier days gets every hour.
    """
    first = month.replace(day=1)
    end = (first + dt.timedelta(days=32)).replace(day=1)
    split = end - dt.timedelta(days=held_out_days)
    start, stop = (F.lit(d.isoformat()).cast("timestamp_ntz") for d in (first, end))
    in_month = (F.col("tpep_pickup_datetime") >= start) & (F.col("tpep_pickup_datetime") < stop)
    demand = hourly_demand(trips.where(in_month)).cache()
    weight = best_prior(demand, first, split, held_out_days)
    return seasonal_forecast(demand, first, split, end, (weight,)).select(
        F.col("zone").alias("PULocationID"), F.col("hour").alias("pickup_hour"), "trips", F.col("forecasts")[0].alias("predicted_trips")
    )
