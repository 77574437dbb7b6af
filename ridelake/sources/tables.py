"""Readers for the trip tables and the two zone files.

Every reader takes a path.  Jobs that work on a data folder find the tables
in it with :func:`table_path`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.parsing import text_to_int

log = logging.getLogger(__name__)

ZONE_SHAPE_SCHEMA = T.StructType(
    [
        T.StructField("objectid", T.LongType()),
        T.StructField("locationid", T.IntegerType()),
        T.StructField("the_geom", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("borough", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with its own schema; nothing is cast or dropped."""
    return spark.read.parquet(path)


def read_trip_file(spark: SparkSession, path: str) -> DataFrame:
    """The monthly trip file: every row and column, timestamps naive."""
    return read_parquet(spark, path)


def read_trip_messages(spark: SparkSession, path: str) -> DataFrame:
    """Trip messages at rest, with the columns a Kafka source gives."""
    return read_parquet(spark, path)


def read_stored_trips(spark: SparkSession, path: str) -> DataFrame:
    """The trips table written by the streaming ingest."""
    return read_parquet(spark, path)


def zone_lookup(zones: DataFrame) -> DataFrame:
    """Zone id as int with zone name and borough; geometry and areas dropped.

    Ids listed twice stay twice, names are copied unchanged.
    """
    return zones.select(
        text_to_int(F.col("location_id").cast("string")).alias("location_id"),
        F.col("zone"),
        F.col("borough"),
    )


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup (the properties of the zone GeoJSON)."""
    return zone_lookup(read_parquet(spark, path))


def read_zone_lookup_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup straight from a GeoJSON feature collection."""
    schema = T.StructType(
        [
            T.StructField(
                "features",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField(
                                "properties",
                                T.StructType(
                                    [
                                        T.StructField("location_id", T.StringType()),
                                        T.StructField("zone", T.StringType()),
                                        T.StructField("borough", T.StringType()),
                                    ]
                                ),
                            )
                        ]
                    )
                ),
            )
        ]
    )
    features = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .json(path)
        .select(F.explode("features").alias("f"))
        .select("f.properties.*")
    )
    return zone_lookup(features)


def zone_shapes(shapes: DataFrame) -> DataFrame:
    """Shape rows keyed by zone id with their WKT text; lengths and areas dropped."""
    return shapes.select(
        F.col("OBJECTID").cast("long").alias("objectid"),
        F.col("LocationID").cast("int").alias("locationid"),
        F.col("the_geom"),
        F.col("zone"),
        F.col("borough"),
    )


def read_zone_shapes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the zone shape file; a missing file warns and gives an empty table."""
    try:
        if fmt == "csv":
            raw = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, escape='"')
        else:
            raw = spark.read.format(fmt).load(path)
        return zone_shapes(raw)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        log.warning("zone shape file %s not found; continuing without shapes", path)
        return spark.createDataFrame([], ZONE_SHAPE_SCHEMA)
