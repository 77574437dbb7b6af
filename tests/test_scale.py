"""Plan shape and skew: broadcasts are size-checked, narrow inputs are spread,
messages are parsed once, and hot keys give whole, exact results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ridelake.operators import ingest as ops
from ridelake.operators.joins import bounded_broadcast
from ridelake.operators.partitions import spread_if_narrow


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_dimension_is_not_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(100).select(F.col("id").cast("int").alias("k"))
        dim = spark.range(50).select(F.col("id").cast("int").alias("k"), F.lit("x").alias("v"))
        small = facts.join(bounded_broadcast(dim, max_rows=100), "k")
        large = facts.join(bounded_broadcast(dim, max_rows=10), "k")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert small.count() == large.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_spread_only_narrow_inputs(spark):
    target = spark.sparkContext.defaultParallelism
    narrow = spark.range(1000).coalesce(1)
    assert spread_if_narrow(narrow).rdd.getNumPartitions() == target
    wide = spark.range(1000).repartition(target * 2)
    assert spread_if_narrow(wide).rdd.getNumPartitions() == target * 2
    nearly = spark.range(1000).repartition(target - 1)
    assert spread_if_narrow(nearly).rdd.getNumPartitions() == target - 1


def test_each_message_is_parsed_once(spark, medium_dir):
    messages = spark.read.parquet(f"{medium_dir}/trip_messages.parquet")
    flagged = ops.flagged_trips(messages)
    for branch in (ops.valid_branch(flagged), ops.rejected_branch(flagged), ops.undecided_branch(flagged)):
        assert _plan(branch).count("from_json(") == 1
    assert _plan(ops.malformed_messages(messages)).count("from_json(") == 1


@pytest.mark.parametrize("copies", [1, 7])
def test_repeated_payloads_are_counted_whole(spark, copies):
    from datetime import datetime

    # Made-up messages: one payload sent many times, one sent `copies` times.
    t = datetime(2025, 4, 1)
    hot = [(0, i, b"hot", t) for i in range(500)]
    other = [(1, i, b"other", t) for i in range(copies)]
    df = spark.createDataFrame(hot + other, "partition int, offset long, value binary, timestamp timestamp_ntz")
    rows = ops.repeated_messages(df.repartition(6)).collect()
    assert len(rows) == 499 + (copies - 1)
    assert {(r["first_partition"], r["first_offset"]) for r in rows if r["partition"] == 0} == {(0, 0)}
    assert {r["copies"] for r in rows if r["partition"] == 0} == {500}
