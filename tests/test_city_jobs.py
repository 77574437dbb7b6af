"""Idle taxis, odd fares, fare summaries and neighbouring zones against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import statistics
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.operators.fares import fare_percentiles, store_fare_summaries
from ridelake.operators.neighbours import neighbouring_zones
from ridelake.operators.waiting import idle_times
from ridelake.plans import files
from ridelake.plans import zones as zone_jobs
from ridelake.sources.tables import zone_shapes


def _queues(trips, max_idle):
    """(arrivals, departures, served, mean wait in minutes) per zone, by playing every event in turn."""
    events = [(end, 0, to) for _, to, _, end in trips] + [(start, 1, zone) for zone, _, start, _ in trips]
    out, waiting = defaultdict(lambda: [0, 0, []]), defaultdict(deque)
    for time, leaves, zone in sorted(events):
        own = out[zone]
        own[leaves] += 1
        if not leaves:
            waiting[zone].append(time)
            continue
        while waiting[zone] and time - waiting[zone][0] > max_idle:
            waiting[zone].popleft()
        if waiting[zone]:
            own[2].append((time - waiting[zone].popleft()).total_seconds() / 60)
    return {z: (a, d, len(w), pytest.approx(statistics.mean(w)) if w else None) for z, (a, d, w) in out.items()}


def _idle(df, minutes):
    return {r[0]: tuple(r[1:]) for r in idle_times(df, minutes).collect()}


@pytest.mark.parametrize("minutes", [0, 60, 3000])
def test_idle_times_equal_a_queue(spark, minutes):
    """Made-up trips over several days, with ties, a busy zone and gaps."""
    pick, start = random.Random(minutes), dt.datetime(2024, 12, 1)
    trips = []
    for _ in range(1500):
        left = start + dt.timedelta(minutes=pick.choice((pick.randrange(7200), pick.randrange(300), 1440, 2880)))
        trips.append((pick.choice((1, 1, 1, 2, 3)), pick.choice((1, 1, 2, 2, 4)), left, left + dt.timedelta(minutes=pick.randrange(1, 90))))
    trips.append((9, 9, start, start + dt.timedelta(microseconds=1500)))
    df = spark.createDataFrame(trips, "pulocationid int, dolocationid int, pickup_time timestamp_ntz, dropoff_time timestamp_ntz")
    assert _idle(df, minutes) == _queues(trips, dt.timedelta(minutes=minutes))
    assert idle_times(df.limit(0)).count() == 0


def test_idle_times_of_the_trip_file(spark, medium_dir):
    trips = files.valid_file_trips(spark.read.parquet(f"{medium_dir}/trip_records.parquet")).where("dropoff_time > pickup_time")
    rows = [tuple(r) for r in trips.select("pulocationid", "dolocationid", "pickup_time", "dropoff_time").collect()]
    found = {r[0]: tuple(r[1:]) for r in files.taxi_idle_time_by_zone(spark, medium_dir).collect()}
    assert found == _queues(rows, dt.timedelta(hours=1))


def test_summaries_answer_any_range(spark, medium_dir, scratch):
    stored = spark.read.parquet(f"{medium_dir}/stored_trips.parquet")
    table, middle = os.path.join(scratch, "summaries"), dt.datetime(2024, 12, 12)
    # The second half is added later, from its own trips.
    store_fare_summaries(stored.where(F.col("pickup_time") < middle), table)
    store_fare_summaries(stored.where(F.col("pickup_time") >= middle), table)
    rows = stored.where("valid AND NOT isnan(fare_amount)").select("pu_borough", "pickup_time", F.col("fare_amount").cast("double")).collect()
    for first, last in (("2024-12-01", "2024-12-31"), ("2024-12-09", "2024-12-14"), ("2024-12-20", "2024-12-20")):
        fares = defaultdict(list)
        for name, time, fare in rows:
            if first <= str(time.date()) <= last:
                fares[name].append(fare)
        found = {r["pu_borough"]: r for r in fare_percentiles(spark, table, first, last).collect()}
        assert {k: r["trips"] for k, r in found.items()} == {k: len(v) for k, v in fares.items()}
        for name, values in fares.items():
            for p in (10, 50, 90, 99):
                value = found[name][f"fare_p{p}"]
                assert sum(v < value for v in values) <= (p + 0.5) / 100 * len(values)
                assert sum(v <= value for v in values) >= (p - 0.5) / 100 * len(values)


def _square(x, y, size=1.0, hole=None):
    ring = lambda a, b, s: f"({a} {b}, {a + s} {b}, {a + s} {b + s}, {a} {b + s}, {a} {b})"
    return ring(x, y, size) + (f", {ring(*hole)}" if hole else "")


def test_made_up_neighbours(spark):
    """Squares that touch, nearly touch, cross, contain each other or lie in a hole."""
    shapes = [
        (1, f"POLYGON ({_square(0, 0)})"),
        (2, "POLYGON ((1 0.5, 2 0.5, 2 1.7, 1 1.5, 1 0.7, 1 0.5))"),
        (3, f"POLYGON ({_square(-1, -1)})"),
        (4, f"POLYGON ({_square(0, 1.0000005, 0.5)})"),
        (5, f"POLYGON ({_square(0, -0.60001, 0.6)})"),
        (6, f"POLYGON ({_square(10, 10, 5, hole=(11, 11, 2))})"),
        (7, f"POLYGON ({_square(11.5, 11.5, 0.5)})"),
        (8, f"MULTIPOLYGON (({_square(30, 30)}), ({_square(13.5, 13.5, 0.5)}))"),
        (9, "POLYGON EMPTY"),
        (9, f"POLYGON ({_square(12.9, 10.5, 0.3)})"),
        (9, "POLYGON ((0 0, 1 1"),
    ]
    rows = [(i, zone, wkt, None, None) for i, (zone, wkt) in enumerate(shapes)]
    table = spark.createDataFrame(rows, "objectid long, locationid int, the_geom string, zone string, borough string")
    pairs = {(1, 2), (1, 3), (1, 4), (6, 8), (6, 9), (3, 5)}
    for cell in (0.3, 4.0):
        assert sorted(map(tuple, neighbouring_zones(table, cell).collect())) == sorted(pairs | {(b, a) for a, b in pairs})


def _gap(a, b):
    """Least distance between the corners of one border and the segments of another."""
    p, q, r = a[:, None, :2], b[None, :, :2], b[None, :, 2:]
    along = np.clip(((p - q) * (r - q)).sum(-1) / np.maximum(((r - q) ** 2).sum(-1), 1e-30), 0, 1)
    return np.sqrt(((p - q - along[..., None] * (r - q)) ** 2).sum(-1)).min()


def _cross(a, b):
    """Whether any segments of two borders cross."""

    def sides(lines, points):
        way, to = (lines[:, None, 2:] - lines[:, None, :2]), points[None] - lines[:, None, :2]
        return np.sign(way[..., 0] * to[..., 1] - way[..., 1] * to[..., 0])

    apart = lambda x, y: sides(x, y[:, :2]) * sides(x, y[:, 2:]) < 0
    return (apart(a, b) & apart(b, a).T).any()


def _inside(point, polygons):
    """Whether a point lies in one of some polygons (lists of rings), outside its holes."""
    x, y = point

    def odd(ring):
        over = (ring[:, 1] > y) != (ring[:, 3] > y)
        r = ring[over]
        return ((r[:, 0] + (y - r[:, 1]) * (r[:, 2] - r[:, 0]) / (r[:, 3] - r[:, 1])) > x).sum() % 2 == 1

    return any(odd(rings[0]) and not any(odd(hole) for hole in rings[1:]) for rings in polygons)


def test_neighbours_in_the_shape_file_equal_all_pairs(spark, medium_dir):
    from ridelake.operators.neighbours import _segments

    shapes = zone_shapes(spark.read.parquet(f"{medium_dir}/zone_shapes.parquet"))
    rings = defaultdict(list)
    for r in _segments(shapes).orderBy("objectid", "polygon", "ring", "place").collect():
        rings[r["zone"], r["objectid"], r["polygon"], r["ring"]].append((r["x1"], r["y1"], r["x2"], r["y2"]))
    polygons = defaultdict(lambda: defaultdict(list))
    for (zone, shape, polygon, _), ring in rings.items():
        polygons[zone][shape, polygon].append(np.array(ring))
    borders = {z: np.concatenate([ring for own in p.values() for ring in own]) for z, p in polygons.items()}
    box = {z: (s[:, :2].min(0) - 1e-5, s[:, :2].max(0) + 1e-5) for z, s in borders.items()}
    within = lambda a, b: any(_inside(own[0][0, :2], polygons[b].values()) for own in polygons[a].values())
    expected = set()
    for a, b in itertools.combinations(borders, 2):
        if (box[a][0] <= box[b][1]).all() and (box[b][0] <= box[a][1]).all():
            x, y = borders[a], borders[b]
            if _cross(x, y) or min(_gap(x, y), _gap(y, x)) <= 1e-6 or within(a, b) or within(b, a):
                expected |= {(a, b), (b, a)}
    found = list(map(tuple, zone_jobs.neighbouring_zones(spark, medium_dir).collect()))
    assert len(expected) > 100 and sorted(found) == sorted(expected)
