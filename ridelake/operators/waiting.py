"""How long taxis wait in a zone between two fares.

Each departure takes the taxi that has waited longest.  Numbering a zone's arrivals
by time, the queue is a single number: the next arrival to be taken.  A departure
moves it past taxis that have left and then by one, if that arrival has happened.

Zones are cut into days, which tasks handle apart.  What a day does to the number
has a simple form (a shift within two limits), so the days' starting points follow
from one row per day, and a busy zone is never one task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.parsing import epoch_seconds

MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE


def _micros(time: str) -> Column:
    fraction = (F.extract(F.lit("SECOND"), F.col(time)) * 1_000_000).cast("long") % 1_000_000
    return epoch_seconds(F.col(time)) * 1_000_000 + fraction


def _serve(start: Column) -> Column:
    """Fold a day's departures: the queue's number after them, trips served and their waits."""

    def step(state: Column, left: Column) -> Column:
        first = F.greatest(state["next"], left["gone"])
        found = first < left["there"]
        wait = F.when(found, left["t"] - F.get("arrived", first.cast("int"))).otherwise(0)
        return F.struct(
            (first + found.cast("long")).alias("next"),
            (state["served"] + found.cast("long")).alias("served"),
            (state["waited"] + wait).alias("waited"),
        )

    zero = F.lit(0).cast("long")
    return F.aggregate("left", F.struct(start.cast("long").alias("next"), zero.alias("served"), zero.alias("waited")), step)


def _days(trips: DataFrame, max_idle: int) -> DataFrame:
    """Per zone and day its arrivals, also those still waiting from before, and its departures.

    A departure knows how many of these arrivals have happened (``there``) and how
    many of them have waited too long (``gone``).
    """
    arrived = _micros("dropoff_time")
    days = F.sequence(F.floor(arrived / DAY), F.floor((arrived + max_idle) / DAY))
    arrivals = trips.select(F.col("dolocationid").alias("zone"), arrived.alias("t"), F.explode(days).alias("day"), F.lit(True).alias("comes"))
    left = _micros("pickup_time")
    departures = trips.select(F.col("pulocationid").alias("zone"), left.alias("t"), F.floor(left / DAY).alias("day"), F.lit(False).alias("comes"))
    events = arrivals.unionByName(departures)
    so_far = Window.partitionBy("zone", "day").orderBy("t")
    comes = F.col("comes").cast("long")
    ranked = events.withColumns(
        {
            "there": F.sum(comes).over(so_far.rangeBetween(Window.unboundedPreceding, 0)),
            "gone": F.coalesce(F.sum(comes).over(so_far.rangeBetween(Window.unboundedPreceding, -max_idle - 1)), F.lit(0)),
        }
    )
    before = F.col("comes") & (F.col("t") < F.col("day") * DAY)
    return ranked.groupBy("zone", "day").agg(
        F.sort_array(F.collect_list(F.when(F.col("comes"), F.col("t")))).alias("arrived"),
        F.sort_array(F.collect_list(F.when(~F.col("comes"), F.struct("t", "there", "gone")))).alias("left"),
        F.count_if(before).alias("carried"),
    )


def idle_times(trips: DataFrame, max_idle_minutes: int = 60) -> DataFrame:
    """Arrivals, departures, departures served by a waiting taxi and their mean wait per zone.

    ``trips`` has ``pulocationid``, ``dolocationid``, ``pickup_time`` and
    ``dropoff_time``.  A taxi that has waited longer than ``max_idle_minutes`` has left.
    """
    days = _days(trips, max_idle_minutes * MINUTE)
    earlier = Window.partitionBy("zone").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    new = F.size("arrived") - F.col("carried")
    # The place of the day's first listed arrival among all of the zone.
    days = days.withColumn("base", F.coalesce(F.sum(new).over(earlier), F.lit(0)) - F.col("carried"))
    days = days.withColumns({"lowest": _serve(F.lit(0))["next"], "highest": _serve(F.col("carried"))["next"]}).cache()

    limits = F.struct("day", "base", "carried", F.size("left").alias("n"), "lowest", "highest")
    zones = days.groupBy("zone").agg(F.sort_array(F.collect_list(limits)).alias("limits"))

    def follow(state: Column, day: Column) -> Column:
        start = F.least(F.greatest(state["next"] - day["base"], F.lit(0)), day["carried"])
        end = F.least(F.greatest(start + day["n"], day["lowest"]), day["highest"])
        starts = F.concat(state["starts"], F.array(F.struct(day["day"].alias("day"), start.alias("start"))))
        return F.struct(F.when(day["n"] > 0, day["base"] + end).otherwise(state["next"]).alias("next"), starts.alias("starts"))

    first = F.struct(F.lit(0).cast("long").alias("next"), F.array().cast("array<struct<day:bigint,start:bigint>>").alias("starts"))
    starts = zones.select("zone", F.inline(F.aggregate("limits", first, follow, lambda s: s["starts"])))
    served = days.join(starts, ["zone", "day"]).select("zone", new.alias("arrivals"), F.size("left").alias("departures"), _serve(F.col("start")).alias("s"))
    waited = F.try_divide(F.sum("s.waited"), F.sum("s.served")) / MINUTE
    return served.groupBy(F.col("zone").alias("location_id")).agg(
        F.sum("arrivals").cast("long").alias("arrivals"),
        F.sum("departures").cast("long").alias("departures"),
        F.sum("s.served").cast("long").alias("served"),
        waited.alias("avg_idle_minutes"),
    ).where("arrivals + departures > 0")
