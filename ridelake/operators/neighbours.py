"""Which zones border each other: a spatial join of border segments through a grid.

Every segment is listed in the grid cells it passes, so only segments of one cell are
compared.  Two zones whose borders stay apart can still lie one within the other; a
corner of each polygon is then inside the other zone, which counting border crossings shows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.geometry import parse_shapes, zone_shape_failures

# Zones up to this many degrees apart border each other.
TOUCHING = 1e-6
# Width of a grid cell in degrees, a few times the usual length of a segment.
CELL = 0.004


def _segments(shapes: DataFrame) -> DataFrame:
    """One row per border segment of the readable shapes, with its polygon and ring."""
    parsed = parse_shapes(shapes)
    readable = F.when(F.col("parse_status") == "ok", F.col("parts"))
    polygons = parsed.select("objectid", F.col("locationid").alias("zone"), F.posexplode(readable).alias("polygon", "_p"))
    rings = polygons.select("objectid", "zone", "polygon", F.posexplode("_p").alias("ring", "_r"))
    ends = F.arrays_zip(F.slice("_r", 1, F.size("_r") - 1).alias("a"), F.slice("_r", 2, F.size("_r") - 1).alias("b"))
    lines = rings.select("objectid", "zone", "polygon", "ring", F.posexplode(ends).alias("place", "_s"))
    points = [F.col(f"_s.{end}.{axis}").alias(f"{axis}{i}") for i, end in ((1, "a"), (2, "b")) for axis in "xy"]
    return lines.select("objectid", "zone", "polygon", "ring", "place", *points).join(zone_shape_failures(shapes), "objectid", "left_anti")


def _cells(low: Column, high: Column, cell: float) -> Column:
    return F.sequence(F.floor((low - TOUCHING) / cell), F.floor((high + TOUCHING) / cell))


def _in_cells(segments: DataFrame, cell: float) -> DataFrame:
    """Each segment once per grid cell near it; long ones are followed piece by piece."""
    longest = F.greatest(F.abs(F.col("x2") - F.col("x1")), F.abs(F.col("y2") - F.col("y1")))
    pieces = segments.withColumn("_n", F.ceil(longest / cell) + 1).select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))).alias("_i"))
    at = lambda axis, i: F.col(f"{axis}1") + (F.col(f"{axis}2") - F.col(f"{axis}1")) * i / F.col("_n")
    for axis in "xy":
        ends = at(axis, F.col("_i") - 1), at(axis, F.col("_i"))
        pieces = pieces.withColumn(f"_c{axis}", F.explode(_cells(F.least(*ends), F.greatest(*ends), cell)))
    return pieces.drop("_n", "_i").distinct()


def _from_line(px: Column, py: Column, line: str) -> Column:
    """Squared distance of a point from a segment."""
    x1, y1, x2, y2 = (F.col(f"{line}.{c}") for c in ("x1", "y1", "x2", "y2"))
    dx, dy = x2 - x1, y2 - y1
    along = F.coalesce(F.try_divide((px - x1) * dx + (py - y1) * dy, dx * dx + dy * dy), F.lit(0.0))
    t = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
    return F.pow(px - x1 - t * dx, 2) + F.pow(py - y1 - t * dy, 2)


def _side(px: Column, py: Column, line: str) -> Column:
    x1, y1, x2, y2 = (F.col(f"{line}.{c}") for c in ("x1", "y1", "x2", "y2"))
    return F.signum((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1))


def _touch() -> Column:
    """Whether segments ``a`` and ``b`` cross or come as near as neighbours do."""
    ends = [(F.col(f"{line}.x{i}"), F.col(f"{line}.y{i}"), other) for line, other in ("ab", "ba") for i in (1, 2)]
    near = F.least(*[_from_line(*end) for end in ends]) <= (TOUCHING * (1 + 1e-6)) ** 2
    sides = [_side(*end) for end in ends]
    return near | ((sides[0] * sides[1] < 0) & (sides[2] * sides[3] < 0))


def _within(segments: DataFrame, cell: float) -> DataFrame:
    """Pairs of zones where a corner of a polygon of the first lies inside the second."""
    corners = segments.where("ring = 0 AND place = 0").select(F.col("zone").alias("a"), "objectid", "polygon", F.col("x1").alias("px"), F.col("y1").alias("py"))
    corners = corners.select("a", F.struct("objectid", "polygon").alias("corner"), "px", "py", F.floor(F.col("py") / cell).alias("row"))
    rows = segments.withColumn("row", F.explode(_cells(F.least("y1", "y2"), F.greatest("y1", "y2"), cell)))
    met = corners.join(rows, "row").where((F.col("a") != F.col("zone")) & ((F.col("y1") > F.col("py")) != (F.col("y2") > F.col("py"))))
    cross = F.col("x1") + (F.col("py") - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    polygon = ["a", "corner", "zone", "objectid", "polygon"]
    rings = met.where(cross > F.col("px")).groupBy(*polygon, "ring").agg((F.count(F.lit(1)) % 2 == 1).alias("inside"))
    inside = rings.groupBy(*polygon).agg(F.bool_or(F.col("inside") & (F.col("ring") == 0)).alias("outline"), F.bool_or(F.col("inside") & (F.col("ring") > 0)).alias("hole"))
    return inside.where("outline AND NOT hole").select("a", F.col("zone").alias("b"))


def neighbouring_zones(shapes: DataFrame, cell: float = CELL) -> DataFrame:
    """``(location_id, neighbour_id)`` for zones that touch, overlap or contain each other, in both directions.

    A zone covers the shapes of all its rows, without their holes.  Rows that
    :func:`zone_shape_failures` lists cover nothing.
    """
    segments = _segments(shapes).cache()
    placed = _in_cells(segments, cell)
    side = lambda name: placed.select("_cx", "_cy", F.col("zone").alias(f"zone_{name}"), F.struct("x1", "y1", "x2", "y2").alias(name))
    met = side("a").join(side("b"), ["_cx", "_cy"]).where((F.col("zone_a") < F.col("zone_b")) & _touch())
    pairs = met.select(F.col("zone_a").alias("a"), F.col("zone_b").alias("b")).distinct().unionByName(_within(segments, cell))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    return both.select(F.col("a").alias("location_id"), F.col("b").alias("neighbour_id"))
