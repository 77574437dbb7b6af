"""Zone geometry as column expressions over WKT text.

A shape is parsed into ``parts``: an array of polygons, each an array of
rings, each an array of ``struct<x double, y double>`` vertices as written
(x is longitude).  All work happens inside the row with Spark's
higher-order array functions, so a shape never leaves its task and no
shuffle is needed; the lambdas below build JVM expressions, not Python UDFs.

* Region centroid: shoelace sums per ring around a local origin (the shape's
  first vertex, for precision).  A polygon's first ring counts with positive
  area and later rings (holes) with negative area, whatever their direction.
* Convex hull: Andrew's monotone chain (A. M. Andrew, 1979) over the sorted
  distinct vertices, folded with ``aggregate``.  Popping the stack while the
  last turn is not to the left equals keeping the stack up to the last
  position that still turns left, which one ``filter`` finds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGON = "POLYGON"
MULTIPOLYGON = "MULTIPOLYGON"

POINT_TYPE = "struct<x:double,y:double>"
RING_TYPE = f"array<{POINT_TYPE}>"

# Characters a coordinate list may hold.
_BODY_CHARS = r"^[0-9eE+\-.\s,()]*$"
# Parenthesis skeletons of a complete polygon and multipolygon.
_POLYGON_SKELETON = r"^\((\(\))+\)$"
_MULTIPOLYGON_SKELETON = r"^\((\((\(\))+\))+\)$"
# Separators between polygons of a multipolygon and between rings.
_POLYGON_SEPARATOR = r"\)\s*\)\s*,\s*\(\s*\("
_RING_SEPARATOR = r"\)\s*,\s*\("


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst may inline a column's definition wherever it is referenced, also
    inside lambdas that run once per vertex; binding it to a lambda variable
    keeps an expensive value (a parsed shape, a hull) computed once per row.
    """
    return F.get(F.transform(F.array(value), body), 0)


def geometry_kind(wkt: Column) -> Column:
    """The upper-cased leading keyword of the text."""
    return F.upper(F.regexp_extract(wkt, r"^\s*([A-Za-z]+)", 1))


def geometry_body(wkt: Column) -> Column:
    """The text after the keyword, without surrounding white space."""
    return F.regexp_replace(wkt, r"^\s*[A-Za-z]+\s*|\s+$", "")


def is_empty_text(kind: Column, body: Column) -> Column:
    return kind.isin(POLYGON, MULTIPOLYGON) & (F.upper(body) == "EMPTY")


def is_well_formed(kind: Column, body: Column) -> Column:
    """True when the parentheses nest as a polygon or multipolygon requires
    and only coordinate characters appear."""
    skeleton = F.regexp_replace(body, r"[^()]", "")
    return body.rlike(_BODY_CHARS) & (
        ((kind == POLYGON) & skeleton.rlike(_POLYGON_SKELETON))
        | ((kind == MULTIPOLYGON) & skeleton.rlike(_MULTIPOLYGON_SKELETON))
    )


def _point(text: Column) -> Column:
    coords = F.split(F.regexp_replace(text, r"^\s+|\s+$", ""), r"\s+")
    return F.struct(
        F.get(coords, 0).try_cast("double").alias("x"),
        F.get(coords, 1).try_cast("double").alias("y"),
        F.size(coords).alias("n"),
    )


def split_parts(kind: Column, body: Column) -> Column:
    """Split a well-formed body into polygons, rings and points.

    Points carry ``n``, their number of coordinates, so callers can reject
    anything but two numbers.
    """
    inner = F.regexp_replace(body, r"^[\s(]+|[\s)]+$", "")
    polygons = F.when(kind == POLYGON, F.array(inner)).otherwise(F.split(inner, _POLYGON_SEPARATOR))
    return F.transform(
        polygons,
        lambda poly: F.transform(
            F.split(poly, _RING_SEPARATOR),
            lambda ring: F.transform(F.split(ring, ","), _point),
        ),
    )


def points_are_valid(raw_parts: Column) -> Column:
    """True when every ring is closed and every point has two numbers."""
    return F.forall(
        raw_parts,
        lambda poly: F.forall(
            poly,
            lambda ring: (F.size(ring) >= 4)
            & (F.get(ring, 0) == F.element_at(ring, -1))
            & F.forall(ring, lambda p: (p["n"] == 2) & p["x"].isNotNull() & p["y"].isNotNull()),
        ),
    )


def strip_point_sizes(raw_parts: Column) -> Column:
    return F.transform(
        raw_parts,
        lambda poly: F.transform(
            poly,
            lambda ring: F.transform(ring, lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))),
        ),
    )


# ---------------------------------------------------------------------------
# Areas and centroids


def _zero_sums() -> Column:
    return F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))


def ring_sums(ring: Column, ox: Column, oy: Column) -> Column:
    """struct(a2, mx, my) of a ring around the origin (ox, oy): twice the
    signed area and the area moments times six.  The ring is closed
    implicitly, last vertex to first."""
    nxt = F.concat(F.slice(ring, 2, F.size(ring) - 1), F.slice(ring, 1, 1))
    terms = F.zip_with(
        ring,
        nxt,
        lambda a, b: F.struct(
            ((a["x"] - ox) * (b["y"] - oy) - (b["x"] - ox) * (a["y"] - oy)).alias("c"),
            ((a["x"] - ox) + (b["x"] - ox)).alias("sx"),
            ((a["y"] - oy) + (b["y"] - oy)).alias("sy"),
        ),
    )
    return F.aggregate(
        terms,
        _zero_sums(),
        lambda acc, t: F.struct(
            (acc["a2"] + t["c"]).alias("a2"),
            (acc["mx"] + t["sx"] * t["c"]).alias("mx"),
            (acc["my"] + t["sy"] * t["c"]).alias("my"),
        ),
    )


def region_centroid(parts: Column) -> Column:
    """struct(x, y, area) of the union of the polygons, holes subtracted.

    x and y are NULL when the area is zero.
    """
    return let(parts, _region_centroid_of)


def _region_centroid_of(parts: Column) -> Column:
    return let(F.get(F.get(F.get(parts, 0), 0), 0), lambda origin: _centroid_around(parts, origin))


def _centroid_around(parts: Column, origin: Column) -> Column:
    ox, oy = origin["x"], origin["y"]
    rings = F.flatten(
        F.transform(
            parts,
            lambda poly: F.transform(
                poly, lambda ring, i: F.struct((i > 0).alias("hole"), ring_sums(ring, ox, oy).alias("s"))
            ),
        )
    )

    def add(acc: Column, r: Column) -> Column:
        weight = F.when(r["hole"], F.lit(-1.0)).otherwise(F.lit(1.0))
        orient = F.signum(r["s"]["a2"])
        return F.struct(
            (acc["a2"] + weight * F.abs(r["s"]["a2"])).alias("a2"),
            (acc["mx"] + weight * orient * r["s"]["mx"]).alias("mx"),
            (acc["my"] + weight * orient * r["s"]["my"]).alias("my"),
        )

    def finish(total: Column) -> Column:
        three_a2 = F.when(total["a2"] != 0, total["a2"] * 3.0)
        return F.struct(
            (ox + F.try_divide(total["mx"], three_a2)).alias("x"),
            (oy + F.try_divide(total["my"], three_a2)).alias("y"),
            (total["a2"] / 2.0).alias("area"),
        )

    return let(F.aggregate(rings, _zero_sums(), add), finish)


# ---------------------------------------------------------------------------
# Convex hull


def sorted_vertices(parts: Column) -> Column:
    """All distinct vertices of all parts and rings, sorted by x then y."""
    return F.array_sort(F.array_distinct(F.flatten(F.flatten(parts))))


def _cross(o: Column, a: Column, b: Column) -> Column:
    return (a["x"] - o["x"]) * (b["y"] - o["y"]) - (a["y"] - o["y"]) * (b["x"] - o["x"])


def monotone_chain(points: Column) -> Column:
    """One half of the hull over sorted points, keeping strict left turns."""

    def step(stack: Column, p: Column) -> Column:
        n = F.size(stack)
        last_left = F.array_max(
            F.filter(
                F.sequence(F.lit(2), n),
                lambda k: _cross(F.get(stack, k - 2), F.get(stack, k - 1), p) > 0,
            )
        )
        keep = F.when(n < 2, n).otherwise(F.coalesce(last_left, F.lit(1)))
        return F.concat(F.slice(stack, F.lit(1), keep), F.array(p))

    return F.aggregate(points, F.array().cast(RING_TYPE), step)


def convex_hull(parts: Column) -> Column:
    """Hull corners of all vertices, counter-clockwise from the smallest point
    (smallest x, then y), start not repeated; collinear and repeated points
    are not corners."""
    return let(sorted_vertices(parts), _hull_of_sorted)


def _hull_of_sorted(points: Column) -> Column:
    chains = F.struct(monotone_chain(points).alias("lower"), monotone_chain(F.reverse(points)).alias("upper"))
    return F.when(F.size(points) < 3, points).otherwise(
        let(
            chains,
            lambda h: F.concat(
                F.slice(h["lower"], F.lit(1), F.size(h["lower"]) - 1),
                F.slice(h["upper"], F.lit(1), F.size(h["upper"]) - 1),
            ),
        )
    )
