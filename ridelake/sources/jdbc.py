"""JDBC tables: the trips and rejected-trips tables in a database.

Reads are split into parallel range queries on a numeric column, and the
projection and filter are pushed into the database.  Writes append; JDBC
gives at-least-once delivery from a stream, so a replayed micro-batch may
repeat rows (the Parquet table store in :mod:`ridelake.streaming` does not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, user: str | None = None, password: str | None = None, driver: str | None = None) -> dict[str, str]:
    """Connection options; credentials come from the caller, never from code."""
    opts = {"url": url}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    return opts


def read_jdbc_table(
    spark: SparkSession,
    options: dict[str, str],
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table, in ``num_partitions`` range queries when a numeric
    ``partition_column`` and its bounds are given."""
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.option("preferTimestampNTZ", "true").load()


def read_jdbc_query(spark: SparkSession, options: dict[str, str], query: str) -> DataFrame:
    """Read the result of a query that the database runs (projection and filter included)."""
    return (
        spark.read.format("jdbc")
        .options(**options)
        .option("query", query)
        .option("preferTimestampNTZ", "true")
        .load()
    )


def append_jdbc(df: DataFrame, options: dict[str, str], table: str, batch_size: int = 10_000) -> None:
    """Append rows to a table, in batched inserts from every partition."""
    (
        df.write.format("jdbc")
        .options(**options)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .mode("append")
        .save()
    )


def jdbc_sink(options: dict[str, str], table: str):
    """A table writer for :class:`ridelake.streaming.ingest.TripBatchWriter`."""

    def write(df: DataFrame, batch_id: int) -> None:
        append_jdbc(df, options, table)

    return write
