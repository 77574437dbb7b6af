"""Zone geometry against closed-form centroids and a brute-force hull."""

from __future__ import annotations

import math
import random

import pytest

from ridelake.operators import geometry as geo

# Shapes with centroids worked out by hand.
SHAPES = [
    (0, 0, "POLYGON ((0 0, 2 0, 2 1, 1 1, 1 2, 0 2, 0 0))", (5 / 6, 5 / 6)),
    (1, 1, "MULTIPOLYGON (((0 0, 2 0, 2 1, 1 1, 1 2, 0 2, 0 0)))", (19 / 21, 19 / 21)),
    (2, 2, "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))", (61 / 30, 61 / 30)),
    (3, 3, "MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((4 0, 5 0, 5 1, 4 1, 4 0)))", (38 / 17, 15 / 17)),
    (4, 4, "not a shape", None),
    (5, 5, "POLYGON EMPTY", None),
    (6, 6, None, None),
    (7, 7, "MULTIPOLYGON (((0 0, 2 0, 2 2", None),
    (8, 8, "POLYGON ((0 0, 1 1, 2 2, 0 0))", None),
    (12, 12, "POLYGON ((0 0, 4 0, 4 4))", None),
    (9, 9, "  polygon((0 0,0 2,2 2,2 0,0 0)) ", (1.0, 1.0)),
    (10, 10, "POINT (1 2)", None),
    (11, 11, "MULTIPOLYGON EMPTY", None),
]


@pytest.fixture(scope="module")
def shapes(spark):
    rows = [(o, loc, wkt) for o, loc, wkt, _ in SHAPES]
    return spark.createDataFrame(rows, "objectid long, locationid int, the_geom string")


def test_centroids_match_closed_forms(shapes):
    got = {r["objectid"]: (r["longitude"], r["latitude"]) for r in geo.zone_centroids(shapes).collect()}
    assert len(got) == len(SHAPES)
    for objectid, _, _, want in SHAPES:
        if want is None:
            assert got[objectid] == (None, None), objectid
        else:
            assert got[objectid] == pytest.approx(want, rel=1e-12), objectid


def test_failure_reasons(shapes):
    got = {r["objectid"]: r["reason"] for r in geo.zone_shape_failures(shapes).collect()}
    assert got == {
        4: "unparseable",
        5: "empty",
        6: "null",
        7: "unparseable",
        8: "zero_area",
        10: "unparseable",
        11: "empty",
        12: "unparseable",
    }


def test_true_centroid_of_multipolygon_sums_parts(shapes):
    got = {r["objectid"]: (r["longitude"], r["latitude"]) for r in geo.polygon_zone_centroids(shapes).collect()}
    # Square of area 4 at (1, 1) and square of area 1 at (4.5, 0.5).
    assert got[3] == pytest.approx(((4 * 1 + 4.5) / 5, (4 * 1 + 0.5) / 5))
    assert got[1] == pytest.approx((5 / 6, 5 / 6))


def test_vertices_keep_closing_vertex_and_rings(shapes):
    rows = geo.zone_shape_vertices(shapes).where("objectid = 2").orderBy("ring", "position").collect()
    assert [(r["ring"], r["position"]) for r in rows][:6] == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 4), (1, 0)]
    assert len(rows) == 10
    assert {r["kind"] for r in rows} == {"POLYGON"}


def _brute_force_hull(points):
    """Corners: points that are an extreme point of the set (not inside or on
    a segment between two others), counter-clockwise from the smallest."""
    pts = sorted(set(points))
    corners = []
    for p in pts:
        others = [q for q in pts if q != p]
        # p is a corner when some line through p has all other points strictly
        # on one side, that is when the directions to them leave a gap above pi.
        angles = sorted(math.atan2(q[1] - p[1], q[0] - p[0]) for q in others)
        gaps = [angles[i + 1] - angles[i] for i in range(len(angles) - 1)] + [angles[0] + 2 * math.pi - angles[-1]]
        is_corner = max(gaps) > math.pi + 1e-12
        if is_corner:
            corners.append(p)
    start = min(corners)
    cx = sum(c[0] for c in corners) / len(corners)
    cy = sum(c[1] for c in corners) / len(corners)
    ordered = sorted(corners, key=lambda c: math.atan2(c[1] - cy, c[0] - cx))
    i = ordered.index(start)
    return ordered[i:] + ordered[:i]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_hull_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    # Made-up multipolygons: random integer points, with repeats and collinear runs.
    parts = []
    pts_all = []
    for _ in range(3):
        ring = [(rnd.randint(0, 20), rnd.randint(0, 20)) for _ in range(12)]
        ring = ring + [(0, 0), (10, 0), (20, 0)] + [ring[0]]
        pts_all.extend(ring)
        parts.append("((" + ", ".join(f"{x} {y}" for x, y in ring) + "))")
    wkt = "MULTIPOLYGON (" + ", ".join(parts) + ")"
    df = spark.createDataFrame([(1, 1, wkt)], "objectid long, locationid int, the_geom string")
    got = [(r["x"], r["y"]) for r in geo.zone_convex_hulls(df).orderBy("position").collect()]
    want = [(float(x), float(y)) for x, y in _brute_force_hull([(float(x), float(y)) for x, y in pts_all])]
    assert got == want


def test_centroid_follows_translation(spark):
    base = "POLYGON ((0 0, 3 0, 3 1, 1 1, 1 3, 0 3, 0 0), (0.2 0.2, 0.5 0.2, 0.5 0.5, 0.2 0.2))"
    moved = "POLYGON ((-74 40, -71 40, -71 41, -73 41, -73 43, -74 43, -74 40), (-73.8 40.2, -73.5 40.2, -73.5 40.5, -73.8 40.2))"
    df = spark.createDataFrame([(1, 1, base), (2, 2, moved)], "objectid long, locationid int, the_geom string")
    got = {r["objectid"]: (r["longitude"], r["latitude"]) for r in geo.zone_centroids(df).collect()}
    assert got[2] == pytest.approx((got[1][0] - 74, got[1][1] + 40), abs=1e-9)


def test_ring_direction_does_not_matter(spark):
    ccw = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))"
    cw = "POLYGON ((0 0, 0 4, 4 4, 4 0, 0 0), (1 1, 1 2, 2 2, 2 1, 1 1))"
    df = spark.createDataFrame([(1, 1, ccw), (2, 2, cw)], "objectid long, locationid int, the_geom string")
    got = {r["objectid"]: (r["longitude"], r["latitude"]) for r in geo.zone_centroids(df).collect()}
    assert got[1] == pytest.approx(got[2])


def test_real_shapes_parse(spark, medium_dir):
    from ridelake.sources.tables import read_zone_shapes

    shapes = read_zone_shapes(spark, f"{medium_dir}/zone_shapes.parquet")
    failures = {r["reason"] for r in geo.zone_shape_failures(shapes).collect()}
    assert failures <= {"null", "empty", "unparseable", "zero_area"}
    centroids = geo.zone_centroids(shapes).where("latitude IS NOT NULL").collect()
    assert len(centroids) >= shapes.count() - 5
    for r in centroids:
        assert 40 < r["latitude"] < 41.5 and -75 < r["longitude"] < -73
