"""How long a trip will take, estimated from what is known when it starts.

A trip's pace (its time over its length plus a fixed mile for start and end) is the
city's usual pace, corrected for the length of the trip, the hour of the week, both
zones and the route.  Each correction is the mean of what the ones before it leave
over, drawn towards none where few trips speak for it.  Means are taken of logarithms
in whole units, so their sums are exact: one set of trips gives one model, in any order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import bounded_broadcast

# Columns that each correction goes by, from the broadest to the finest.
CORRECTIONS = (("length_band",), ("week_hour",), ("pulocationid",), ("dolocationid",), ("pulocationid", "dolocationid"))
# As many trips without a correction are added to every group's own.
PRIOR_TRIPS = 10
# Whole units per unit of a logarithm, and length bands per unit.
UNITS = 100_000
BANDS = 10
# Minutes per mile before any trip is known.
FIRST_PACE = 4.0


def _length() -> Column:
    return F.col("planned_miles") + 1.0


def _with_groups(trips: DataFrame) -> DataFrame:
    time = F.col("pickup_time")
    return trips.withColumns(
        {
            "length_band": F.floor(F.ln(_length()) * BANDS).cast("int"),
            "week_hour": F.weekday(time) * 24 + F.hour(time),
        }
    )


def _corrected(trips: DataFrame, effects: list[tuple[tuple[str, ...], DataFrame]]) -> DataFrame:
    """``trips`` with ``correction``, the sum of their groups' effects in units."""
    total = F.lit(0).cast("long")
    for i, (keys, effect) in enumerate(effects):
        trips = trips.join(effect.withColumnRenamed("effect", f"effect_{i}"), list(keys), "left")
        total = total + F.coalesce(F.col(f"effect_{i}"), F.lit(0))
    return trips.withColumn("correction", total).drop(*[f"effect_{i}" for i in range(len(effects))])


def estimate_durations(trips: DataFrame, month: dt.date, held_out_days: int) -> DataFrame:
    """``trips`` of the month's last ``held_out_days`` with ``predicted_minutes``, learned from the days before.

    ``trips`` has ``pickup_time``, ``pulocationid``, ``dolocationid``, ``planned_miles``
    (not negative) and ``trip_duration_minutes``.  Without any earlier trip the
    estimate is ``FIRST_PACE`` alone.
    """
    first = month.replace(day=1)
    end = (first + dt.timedelta(days=32)).replace(day=1)
    start, split, stop = (F.lit(d.isoformat()).cast("timestamp_ntz") for d in (first, end - dt.timedelta(days=held_out_days), end))
    grouped = _with_groups(trips.where((F.col("pickup_time") >= start) & (F.col("pickup_time") < stop)))
    # A trip within one second counts as a second long.
    pace = F.ln(F.greatest("trip_duration_minutes", F.lit(1 / 60)) / _length())
    groups = sorted({key for keys in CORRECTIONS for key in keys})
    known = grouped.where(F.col("pickup_time") < split).select(*groups, F.round(pace * UNITS).cast("long").alias("pace")).cache()
    usual = known.agg(F.round(F.sum("pace") / F.count("pace")).cast("long")).first()[0]
    usual_pace = F.lit(usual) if usual is not None else F.round(F.ln(F.lit(FIRST_PACE)) * UNITS).cast("long")
    effects = []
    for keys in CORRECTIONS:
        left_over = F.sum(F.col("pace") - usual_pace - F.col("correction"))
        means = _corrected(known, effects).groupBy(*keys).agg(F.round(left_over / (F.count(F.lit(1)) + PRIOR_TRIPS)).cast("long").alias("effect"))
        effects.append((keys, bounded_broadcast(means.cache())))
    known.unpersist()
    estimated = _corrected(grouped.where(F.col("pickup_time") >= split), effects)
    minutes = F.exp((usual_pace + F.col("correction")) / UNITS) * _length()
    return estimated.withColumn("predicted_minutes", minutes).select(*trips.columns, "predicted_minutes")
