"""Zone shape jobs: vertices, centroids, hulls and failures.

Input is the shape table as :func:`ridelake.sources.tables.zone_shapes`
gives it (``objectid``, ``locationid``, ``the_geom``, ...).  Each shape is
handled inside its own row, so these are narrow, shuffle-free plans; the
only wide step is the final small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.partitions import spread_if_narrow
from ridelake.functions.geometry import (
    MULTIPOLYGON,
    POLYGON,
    geometry_body,
    geometry_kind,
    convex_hull,
    is_empty_text,
    is_well_formed,
    points_are_valid,
    region_centroid,
    split_parts,
    strip_point_sizes,
)


def parse_shapes(shapes: DataFrame, wkt_col: str = "the_geom") -> DataFrame:
    """Add ``kind``, ``parse_status`` ('null', 'empty', 'unparseable', 'ok')
    and ``parts`` (set only when the status is 'ok')."""
    wkt = F.col(wkt_col)
    staged = spread_if_narrow(shapes).withColumns({"kind": geometry_kind(wkt), "_body": geometry_body(wkt)})
    kind, body = F.col("kind"), F.col("_body")
    staged = staged.withColumn("_raw", F.when(is_well_formed(kind, body), split_parts(kind, body)))
    status = (
        F.when(wkt.isNull(), "null")
        .when(is_empty_text(kind, body), "empty")
        .when(F.col("_raw").isNull(), "unparseable")
        .when(~points_are_valid(F.col("_raw")), "unparseable")
        .otherwise("ok")
    )
    staged = staged.withColumn("parse_status", status)
    return staged.withColumn(
        "parts", F.when(F.col("parse_status") == "ok", strip_point_sizes(F.col("_raw")))
    ).drop("_body", "_raw")


def with_hull(parsed: DataFrame) -> DataFrame:
    """Add ``hull``: convex hull corners of every vertex of the shape."""
    return parsed.withColumn("hull", convex_hull(F.col("parts")))


def zone_shape_vertices(shapes: DataFrame) -> DataFrame:
    """One row per written vertex of every readable shape, closing vertex included.

    Unreadable shapes explode an empty list instead of being filtered: a
    filter would be pushed below the parse and repeat it.
    """
    parsed = parse_shapes(shapes)
    readable = F.when(F.col("parse_status") == "ok", F.col("parts"))
    parts = parsed.select("objectid", "locationid", "kind", F.posexplode(readable).alias("part", "_poly"))
    rings = parts.select(
        "objectid", "locationid", "kind", "part", F.posexplode("_poly").alias("ring", "_ring")
    )
    points = rings.select(
        "objectid", "locationid", "kind", "part", "ring", F.posexplode("_ring").alias("position", "_p")
    )
    return points.select(
        "objectid",
        "locationid",
        "kind",
        F.col("part").cast("int"),
        F.col("ring").cast("int"),
        F.col("position").cast("int"),
        F.col("_p.x").alias("x"),
        F.col("_p.y").alias("y"),
    )


def _centroid_parts(parsed: DataFrame) -> DataFrame:
    """``_cparts``: the polygon itself, or for a multipolygon its hull."""
    hulled = with_hull(parsed)
    return hulled.withColumn(
        "_cparts",
        F.when(F.col("kind") == MULTIPOLYGON, F.array(F.array(F.col("hull")))).when(
            F.col("kind") == POLYGON, F.col("parts")
        ),
    )


def with_zone_centroid(shapes: DataFrame) -> DataFrame:
    """Add ``parse_status``, ``kind`` and ``_c`` (struct x, y, area) as the map uses them."""
    staged = _centroid_parts(parse_shapes(shapes))
    return staged.withColumn(
        "_c", F.when(F.col("parse_status") == "ok", region_centroid(F.col("_cparts")))
    )


def zone_centroids(shapes: DataFrame) -> DataFrame:
    """One map point per shape row: the polygon's area centroid, or for a
    multipolygon the centroid of its convex hull; bad shapes give NULLs."""
    staged = with_zone_centroid(shapes)
    return staged.select(
        "objectid",
        "locationid",
        F.col("_c.y").alias("latitude"),
        F.col("_c.x").alias("longitude"),
    )


def polygon_zone_centroids(shapes: DataFrame) -> DataFrame:
    """The true area centroid of every shape row: all parts, holes subtracted."""
    parsed = parse_shapes(shapes)
    c = F.when(F.col("parse_status") == "ok", region_centroid(F.col("parts")))
    return parsed.withColumn("_c", c).select(
        "objectid",
        "locationid",
        F.col("_c.y").alias("latitude"),
        F.col("_c.x").alias("longitude"),
    )


def zone_convex_hulls(shapes: DataFrame) -> DataFrame:
    """Hull corners of every readable multipolygon, counter-clockwise from
    the smallest x (then y), numbered from 0."""
    hulls = with_hull(parse_shapes(shapes))
    wanted = F.when(
        (F.col("parse_status") == "ok") & (F.col("kind") == MULTIPOLYGON), F.col("hull")
    )
    return hulls.select(
        "objectid", "locationid", F.posexplode(wanted).alias("position", "_p")
    ).select(
        "objectid",
        "locationid",
        F.col("position").cast("int"),
        F.col("_p.x").alias("x"),
        F.col("_p.y").alias("y"),
    )


def zone_shape_failures(shapes: DataFrame) -> DataFrame:
    """Shapes that give no centroid, with the reason.

    The failing rows are kept by filtering a one-element array per row, not
    with a row filter, which Spark would push below the parse and repeat.
    """
    staged = with_zone_centroid(shapes)
    reason = F.when(F.col("parse_status") != "ok", F.col("parse_status")).when(
        F.col("_c.x").isNull() | F.col("_c.y").isNull(), "zero_area"
    )
    row = F.struct(F.col("objectid"), F.col("locationid"), reason.alias("reason"))
    return staged.select(F.inline(F.filter(F.array(row), lambda r: r["reason"].isNotNull())))
