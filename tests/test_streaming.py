"""The streaming ingest equals the batch transforms, across restarts and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from ridelake.sources.tables import read_zone_lookup


def _multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def messages(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/trip_messages.parquet")


@pytest.fixture(scope="module")
def lookup(spark, small_dir):
    return read_zone_lookup(spark, f"{small_dir}/taxi_zones.parquet")


def _land(messages, folder, i, chunks):
    top = messages.agg(F.max("offset")).first()[0]
    chunk = F.least(F.lit(chunks - 1), F.floor(F.col("offset") * chunks / (top + 1)))
    messages.where(chunk == i).write.parquet(f"{folder}/run-{i:03d}")


def test_ingest_works_off_a_backlog_in_several_batches(spark, messages, lookup, scratch, small_dir):
    from ridelake.plans import ingest as jobs

    folder = os.path.join(scratch, "data")
    messages.repartition(jobs.FILES_PER_BATCH + 1).write.parquet(f"{folder}/trip_messages.parquet")
    spark.read.parquet(f"{small_dir}/taxi_zones.parquet").write.parquet(f"{folder}/taxi_zones.parquet")
    counts = jobs.stream_verdict_counts_by_batch(spark, folder).collect()
    assert {r["batch_id"] for r in counts} == {0, 1}
    assert sum(r["messages"] for r in counts) == messages.count()
