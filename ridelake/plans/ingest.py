"""Ingest jobs over the trip topic, read from a data folder.

Each job reads ``trip_messages`` (the topic as message files) and, where it
needs zones, ``taxi_zones``.  The stream jobs write their tables below the
session's shared folder and return what they stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.columns import MESSAGE_KEY, STORED_TRIP_COLUMNS
from ridelake.functions.validity import VALID
from ridelake.operators import ingest as ops
from ridelake.operators.joins import bounded_broadcast
from ridelake.operators.zones import first_listings
from ridelake.plans.models import fit_tip_run, load_tip_model
from ridelake.session import new_work_dir, stateful_session
from ridelake.sources.messages import subscribe
from ridelake.sources.tables import read_parquet, read_trip_messages, read_zone_lookup, table_path
from ridelake.streaming import metrics, unique
from ridelake.streaming.ingest import (
    STREAM_REJECTED_COLUMNS,
    STREAM_TRIP_COLUMNS,
    IngestTables,
    parquet_table,
    prepared_lookup,
    read_parquet_table,
    run_until_caught_up,
    verdict_counts_by_batch,
)
from ridelake.streaming.predictions import PREDICTION_COLUMNS, TipPredictor
from ridelake.streaming.tables import append_to_table, run_once, write_batches

TYPED_COLUMNS = (
    *MESSAGE_KEY,
    "pickup_time",
    "dropoff_time",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "passenger_count",
    "pulocationid",
    "dolocationid",
    "trip_duration_minutes",
)
UNDECIDED_COLUMNS = STREAM_REJECTED_COLUMNS[:-1]
# Message files per micro-batch: a backlog is worked off in steps, not held at once.
FILES_PER_BATCH = 8


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_messages(spark, table_path(data_dir, "trip_messages"))


def decode_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's eight trip fields as text, keyed by partition and offset."""
    return ops.decode_messages(_messages(spark, data_dir))


def type_trip_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded fields with parsed times, 32-bit measures and the duration."""
    return ops.type_trips(ops.decode_messages(_messages(spark, data_dir))).select(*TYPED_COLUMNS)


def flag_trip_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-valued verdict of every message."""
    return ops.flagged_trips(_messages(spark, data_dir)).select(*MESSAGE_KEY, VALID)


def ingest_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per verdict: valid, invalid and undecided."""
    return ops.verdict_counts(ops.flagged_trips(_messages(spark, data_dir)))


def validation_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data-quality rule, messages failing it and messages where it is unknown."""
    return ops.rule_failures(ops.type_trips(ops.decode_messages(_messages(spark, data_dir))))


def ingest_rejected_trips(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append the rejected branch (verdict false, no zones) to an
    invalid_trips table and return the rows this load appended.

    Each load lands in its own ``load_id`` partition of the table.
    """
    target = table or new_work_dir(spark, "invalid_trips")
    load = uuid.uuid4().hex[:12]
    flagged = ops.flagged_trips(_messages(spark, data_dir))
    rows = ops.rejected_branch(flagged).select(*STREAM_REJECTED_COLUMNS)
    rows.withColumn("load_id", F.lit(load)).write.mode("append").partitionBy("load_id").parquet(target)
    return spark.read.parquet(target).where(F.col("load_id") == load).select(*STREAM_REJECTED_COLUMNS)


def ingest_undecided_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose verdict is NULL, kept so the three branches add up."""
    flagged = ops.flagged_trips(_messages(spark, data_dir))
    return ops.undecided_branch(flagged).select(*UNDECIDED_COLUMNS)


def malformed_trip_messages(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Messages that cannot be read as a trip, written to a quarantine table."""
    target = quarantine_dir or new_work_dir(spark, "malformed_trip_messages")
    ops.malformed_messages(_messages(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def repeated_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages repeating an earlier message's exact payload, with their first copy."""
    return ops.repeated_messages(_messages(spark, data_dir))


def late_trip_messages(spark: SparkSession, data_dir: str, min_days: int = 1) -> DataFrame:
    """Messages sent ``min_days`` full days or more after the trip's pickup."""
    return ops.late_messages(_messages(spark, data_dir), min_days)


def _run_stream(spark: SparkSession, data_dir: str, name: str, keep_preview: bool = False) -> IngestTables:
    tables = IngestTables(new_work_dir(spark, name))
    messages = subscribe(spark, table_path(data_dir, "trip_messages"), max_per_trigger=FILES_PER_BATCH)
    lookup = read_zone_lookup(spark, table_path(data_dir, "taxi_zones"))
    run_until_caught_up(messages, lookup, tables, keep_undecided=True, keep_preview=keep_preview, show_preview=True)
    return tables


def ingest_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ingest over every message and return the trips table."""
    tables = _run_stream(spark, data_dir, "ingest_trip_stream")
    return read_parquet_table(spark, tables.trips, STREAM_TRIP_COLUMNS)


def stream_console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ingest, printing up to five enriched trips per
    micro-batch, and return the printed rows with their batch id."""
    tables = _run_stream(spark, data_dir, "stream_console_preview", keep_preview=True)
    return spark.read.parquet(tables.preview).select(
        F.col("batch_id").cast("long").alias("batch_id"), *STREAM_TRIP_COLUMNS
    )


def stream_verdict_counts_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ingest and report valid, rejected and undecided
    messages per micro-batch: the stream's data-quality log."""
    tables = _run_stream(spark, data_dir, "stream_verdict_counts_by_batch")
    return verdict_counts_by_batch(spark, tables)


def _subscribed(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribe(spark, table_path(data_dir, "trip_messages"), max_per_trigger=FILES_PER_BATCH)


def live_trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live metrics over every message: the dashboard's figures per five minutes and pickup borough."""
    session = stateful_session(spark, metrics.STATE_PARTITIONS)
    root = new_work_dir(spark, "live_trip_metrics")
    lookup = prepared_lookup(read_zone_lookup(session, table_path(data_dir, "taxi_zones")))
    stream = metrics.windowed_metrics(_subscribed(session, data_dir), lookup)
    run_once(append_to_table(stream, root, output_mode="update"))
    return metrics.current_metrics(spark, f"{root}/table")


def _first_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = first_listings(read_parquet(spark, table_path(data_dir, "taxi_zones")))
    return bounded_broadcast(zones.cache())


def unique_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream that stores each valid trip once, however often its message was sent."""
    session = stateful_session(spark, unique.STATE_PARTITIONS)
    root = new_work_dir(spark, "unique_trip_stream")
    run_once(append_to_table(unique.unique_trips(_subscribed(session, data_dir), _first_listings(session, data_dir)), root))
    return read_parquet_table(spark, f"{root}/table", STORED_TRIP_COLUMNS)


def predict_stream_tips(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predict for each valid trip message whether the trip is tipped, with the saved tip classifier.

    ``model_dir`` names a saved classifier; without it the one trained on this folder's stored trips is loaded.
    """
    model = load_tip_model(model_dir or fit_tip_run(spark, data_dir).saved_at)
    root = new_work_dir(spark, "predict_stream_tips")
    predictor = TipPredictor(model, _first_listings(spark, data_dir), parquet_table(f"{root}/table"))
    run_once(write_batches(_subscribed(spark, data_dir), predictor, root))
    return read_parquet_table(spark, f"{root}/table", PREDICTION_COLUMNS)
