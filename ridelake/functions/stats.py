"""Aggregate expressions shared by the metric jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(x: Column) -> Column:
    """The value widened to double, NaN turned into NULL."""
    d = x.cast("double")
    return F.when(~F.isnan(d), d)


def mean_or_zero(x: Column) -> Column:
    """Mean over the non-NULL, non-NaN values; 0 when there are none."""
    return F.coalesce(F.avg(finite_or_null(x)), F.lit(0.0))


def trip_metric_aggregates() -> list[Column]:
    """Trip count and mean distance, fare and tip, as the dashboard shows them."""
    return [
        F.count(F.lit(1)).alias("total_trips"),
        mean_or_zero(F.col("trip_distance")).alias("avg_distance"),
        mean_or_zero(F.col("fare_amount")).alias("avg_fare"),
        mean_or_zero(F.col("tip_amount")).alias("avg_tip"),
    ]


def grouped_trip_metric_aggregates() -> list[Column]:
    """The same metrics with the count named ``trips``, for per-group tables."""
    total, *means = trip_metric_aggregates()
    return [F.count(F.lit(1)).alias("trips"), *means]
