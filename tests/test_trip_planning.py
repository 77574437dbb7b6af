"""Trip durations estimated at the start, and taxis moved to bordering zones."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ridelake.operators.durations import FIRST_PACE, estimate_durations
from ridelake.operators.moves import most_moves, plan_moves
from ridelake.plans import files
from ridelake.plans.zones import neighbouring_zones

MONTH, SPLIT = dt.date(2024, 12, 1), dt.datetime(2024, 12, 25)
START = ["tpep_pickup_datetime", "PULocationID", "DOLocationID", "passenger_count", "trip_distance"]


def test_durations_are_well_below_the_error_of_the_median(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    trips = files.valid_file_trips(spark.read.parquet(f"{folder}/trip_records.parquet"))
    trips = trips.where((F.col("dropoff_time") > F.col("pickup_time")) & (F.col("pickup_time") >= MONTH))
    median = trips.where(F.col("pickup_time") < SPLIT).agg(F.median("trip_duration_minutes")).first()[0]
    estimates = files.estimate_trip_duration(spark, folder)
    error = lambda guess: F.avg(F.abs(guess - F.col("trip_duration_minutes")))
    rows, own, plain = estimates.agg(F.count(F.lit(1)), error(F.col("predicted_minutes")), error(F.lit(median))).first()
    assert rows == trips.where((F.col("pickup_time") >= SPLIT) & (F.col("pickup_time") < dt.datetime(2025, 1, 1))).count()
    assert own <= 0.6 * plain


def test_estimates_use_only_what_is_known_at_the_start(spark, medium_dir, scratch):
    """Held-out trips with other fares and times of arrival, in another order and other files, keep their estimates."""
    trips = spark.read.parquet(f"{medium_dir}/trip_records.parquet")
    held_out = F.col("tpep_pickup_datetime") >= SPLIT
    later = F.col("tpep_dropoff_datetime") + F.expr("INTERVAL 50 MINUTES")
    changed = trips.withColumns(
        {
            "tpep_dropoff_datetime": F.when(held_out, later).otherwise(F.col("tpep_dropoff_datetime")),
            "fare_amount": F.when(held_out & (F.col("fare_amount") > 0), 1.0).otherwise(F.col("fare_amount")),
        }
    )
    changed.repartition(5, "trip_distance").write.parquet(f"{scratch}/trip_records.parquet")
    rows = files.estimate_trip_duration(spark, medium_dir).collect()
    again = files.estimate_trip_duration(spark, scratch).collect()
    estimates = lambda found: {tuple(r[c] for c in START): r["predicted_minutes"] for r in found}
    known = estimates(rows)
    assert all(known[tuple(r[c] for c in START)] == r["predicted_minutes"] for r in rows)
    changed_estimates = estimates(again)
    assert all(changed_estimates[start] == minutes for start, minutes in known.items())
    assert all(0 < minutes < float("inf") for minutes in known.values())


def test_durations_without_earlier_trips(spark):
    columns = "pickup_time timestamp_ntz, pulocationid int, dolocationid int, planned_miles double, trip_duration_minutes double"
    trips = spark.createDataFrame([(dt.datetime(2024, 12, 30, 8), 1, 2, 3.0, 0.0), (dt.datetime(2024, 11, 30), 1, 2, 3.0, 9.0)], columns)
    assert [r["predicted_minutes"] for r in estimate_durations(trips, MONTH, 7).collect()] == [pytest.approx(4 * FIRST_PACE, rel=1e-4)]
    assert estimate_durations(trips.limit(0), MONTH, 7).count() == 0


def _most(spare, lacking, borders):
    """The most taxis that can move: the tightest limit over all sets of givers."""
    limits = []
    for n in range(len(spare) + 1):
        for group in combinations(spare, n):
            served = {b for a, b in borders if a in group}
            limits.append(sum(lacking[b] for b in served) + sum(spare[a] for a in spare if a not in group))
    return min(limits)


def _random_hour(pick):
    spare = {z: pick.randrange(1, 9) for z in range(pick.randrange(1, 8))}
    lacking = {100 + z: pick.randrange(1, 9) for z in range(pick.randrange(1, 8))}
    borders = [(a, b) for a in spare for b in lacking if pick.random() < 0.35]
    return spare, lacking, borders


def _check(moves, spare, lacking, borders):
    given, received = Counter(), Counter()
    for (a, b), taxis in moves.items():
        assert taxis >= 1 and (a, b) in borders
        given[a] += taxis
        received[b] += taxis
    assert all(given[a] <= spare[a] for a in given) and all(received[b] <= lacking[b] for b in received)
    return sum(moves.values())


def test_most_taxis_move():
    pick = random.Random(7)
    for _ in range(400):
        hour = _random_hour(pick)
        assert _check(most_moves(*hour), *hour) == _most(*hour)


def test_moves_of_each_hour_stand_alone(spark):
    """Made-up hours over one map of zones; balanced zones and zones without neighbours take no part."""
    pick, start = random.Random(3), dt.datetime(2024, 12, 1)
    borders = {(a, b) for a in range(12) for b in range(a) if pick.random() < 0.3}
    borders |= {(b, a) for a, b in borders}
    rows = [(zone, start + dt.timedelta(hours=h), pick.randrange(6), pick.randrange(6)) for h in range(20) for zone in range(14)]
    balance = spark.createDataFrame(rows, "location_id int, hour_start timestamp_ntz, departures long, arrivals long")
    neighbours = spark.createDataFrame(sorted(borders), "location_id int, neighbour_id int")
    found = defaultdict(dict)
    for r in plan_moves(balance, neighbours).collect():
        found[r["hour_start"]][r["from_location_id"], r["to_location_id"]] = r["taxis"]
    for hour in {r[1] for r in rows}:
        over = {zone: arrived - left for zone, time, left, arrived in rows if time == hour}
        spare, lacking = {z: n for z, n in over.items() if n > 0}, {z: -n for z, n in over.items() if n < 0}
        possible = [(a, b) for a, b in borders if a in spare and b in lacking]
        assert _check(found[hour], spare, lacking, possible) == _most(spare, lacking, possible)
    assert plan_moves(balance.limit(0), neighbours).count() == plan_moves(balance, neighbours.limit(0)).count() == 0


def test_moves_of_the_trip_file(spark, medium_dir):
    moves = files.plan_taxi_moves(spark, medium_dir).cache()
    over = files.taxi_balance_by_zone_hour(spark, medium_dir).select("hour_start", "location_id", (F.col("arrivals") - F.col("departures")).alias("over"))
    over = {(r[0], r[1]): r[2] for r in over.collect()}
    net = Counter()
    for r in moves.collect():
        net[r["hour_start"], r["from_location_id"]] += r["taxis"]
        net[r["hour_start"], r["to_location_id"]] -= r["taxis"]
    assert net and all(0 < taxis <= over[key] or over[key] <= taxis < 0 for key, taxis in net.items())
    borders = neighbouring_zones(spark, medium_dir).toDF("from_location_id", "to_location_id")
    assert moves.join(borders, ["from_location_id", "to_location_id"], "left_anti").count() == 0
