"""Ingest transforms: decode, type and flag trip messages.

They work on batch and streaming DataFrames alike, so the stream, the
backfill and the data-quality reports share one definition of a trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.columns import DECODED_FIELDS, MEASURES, MESSAGE_FIELDS, MESSAGE_KEY
from ridelake.functions.parsing import (
    duration_minutes,
    is_json_object,
    parse_payload,
    payload_text,
    text_to_float,
    text_to_timestamp,
)
from ridelake.functions.validity import VALID, validity_rules, validity_verdict
from ridelake.operators.partitions import spread_if_narrow


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = MESSAGE_KEY) -> DataFrame:
    """One row per message: its position and the eight trip fields as text.

    Field names are lower-cased.  A NULL or unreadable payload gives NULL
    fields; the message is kept.
    """
    # The payload is parsed once in a projection of its own.  The fields
    # leave through a one-row generator: filters on later columns (the
    # verdict branches) cannot be pushed below it, so they never copy the
    # parse into the filter.
    texts = spread_if_narrow(messages).select(*keep, payload_text(F.col("value")).alias("_t"))
    parsed = texts.select(*keep, "_t", parse_payload(F.col("_t")).alias("_p"))
    checked = parsed.select(*keep, "_p", is_json_object(F.col("_t"), F.col("_p")).alias("_ok"))
    fields = F.struct(
        *[F.when(F.col("_ok"), F.col("_p")[wire]).alias(name) for wire, name in zip(MESSAGE_FIELDS, DECODED_FIELDS)]
    )
    return checked.select(*keep, F.inline(F.array(fields)))


def type_trips(decoded: DataFrame) -> DataFrame:
    """Add parsed times and the duration; cast the three measures in place."""
    pickup = text_to_timestamp(F.col("tpep_pickup_datetime"))
    dropoff = text_to_timestamp(F.col("tpep_dropoff_datetime"))
    typed = decoded.withColumns({m: text_to_float(F.col(m)) for m in MEASURES})
    typed = typed.withColumns({"pickup_time": pickup, "dropoff_time": dropoff})
    return typed.withColumn(
        "trip_duration_minutes", duration_minutes(F.col("pickup_time"), F.col("dropoff_time"))
    )


def flag_validity(typed: DataFrame) -> DataFrame:
    """Add ``valid``, the three-valued AND of the data-quality rules."""
    return typed.withColumn(VALID, validity_verdict())


def flagged_trips(messages: DataFrame, keep: tuple[str, ...] = MESSAGE_KEY) -> DataFrame:
    """Decode, type and flag every message (the common prefix of all branches)."""
    return flag_validity(type_trips(decode_messages(messages, keep)))


def valid_branch(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col(VALID))


def rejected_branch(flagged: DataFrame) -> DataFrame:
    """Rows whose verdict is false; NULL verdicts are not rejected."""
    return flagged.where(~F.col(VALID))


def undecided_branch(flagged: DataFrame) -> DataFrame:
    """Rows whose verdict is NULL, which neither table would otherwise receive."""
    return flagged.where(F.col(VALID).isNull())


def verdict_counts(flagged: DataFrame) -> DataFrame:
    """Exactly three rows: messages per verdict, 0 for a verdict that is absent."""
    counts = flagged.agg(
        F.count_if(F.col(VALID)).alias("valid"),
        F.count_if(~F.col(VALID)).alias("invalid"),
        F.count_if(F.col(VALID).isNull()).alias("undecided"),
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(v).alias("verdict"), F.col(v).cast("long").alias("messages"))
                    for v in ("valid", "invalid", "undecided")
                ]
            )
        )
    )


def rule_failures(typed: DataFrame) -> DataFrame:
    """Per rule, messages where it is false and where it is unknown.

    One pass with conditional counts, then an unpivot of the single row.
    """
    rules = validity_rules()
    aggs = []
    for name, rule in rules:
        aggs.append(F.count_if(~rule).alias(f"{name}__failed"))
        aggs.append(F.count_if(rule.isNull()).alias(f"{name}__unknown"))
    wide = typed.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("rule"),
                        F.col(f"{name}__failed").cast("long").alias("failed"),
                        F.col(f"{name}__unknown").cast("long").alias("unknown"),
                    )
                    for name, _ in rules
                ]
            )
        )
    )


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be read as a trip, with the reason.

    'null': no payload; 'unparseable': the text is not one JSON object;
    'no_fields': an object where none of the eight trip keys holds a value.
    """
    texts = spread_if_narrow(messages).select(*MESSAGE_KEY, F.col("value"), payload_text(F.col("value")).alias("_t"))
    with_parse = texts.select("*", parse_payload(F.col("_t")).alias("_p"))
    checked = with_parse.select(
        *MESSAGE_KEY,
        "value",
        "_t",
        is_json_object(F.col("_t"), F.col("_p")).alias("_ok"),
        F.coalesce(*[F.col(f"_p.{f}") for f in MESSAGE_FIELDS]).isNotNull().alias("_any"),
    )
    reason = (
        F.when(F.col("value").isNull(), "null")
        .when(~F.col("_ok"), "unparseable")
        .when(~F.col("_any"), "no_fields")
    )
    row = F.struct(
        *[F.col(k) for k in MESSAGE_KEY],
        reason.alias("reason"),
        F.make_valid_utf8(F.col("_t")).alias("payload"),
    )
    # An array filter instead of a row filter keeps the parse from being
    # copied into a pushed-down predicate.
    return checked.select(F.inline(F.filter(F.array(row), lambda r: r["reason"].isNotNull())))


def repeated_messages(messages: DataFrame) -> DataFrame:
    """Messages that repeat the exact payload of an earlier message.

    Messages are ordered by send time, partition and offset.  Payloads are
    identified by their SHA-256 digest, so shuffles move a narrow row per
    message, never the payload.  One aggregation per digest (combined on the
    map side, so a payload sent very often costs one row per task) finds the
    group size and its first message; a join then points every later copy to
    it.  A very frequent payload skews only that join, which adaptive
    execution splits.
    """
    keyed = messages.where(F.col("value").isNotNull()).select(
        *MESSAGE_KEY,
        "timestamp",
        F.unhex(F.sha2(F.col("value"), 256)).alias("_d"),
    )
    groups = (
        keyed.groupBy("_d")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
        )
        .where(F.col("copies") > 1)
        .select(
            "_d",
            "copies",
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"),
        )
    )
    later = keyed.join(groups, "_d").where(
        (F.col("partition") != F.col("first_partition")) | (F.col("offset") != F.col("first_offset"))
    )
    return later.select(*MESSAGE_KEY, "first_partition", "first_offset", F.col("copies").cast("long"))


def late_messages(messages: DataFrame, min_days: int = 1) -> DataFrame:
    """Messages sent at least ``min_days`` full 24-hour days after their pickup.

    Both times are wall-clock times.  A message without a readable pickup time
    is left out; invalid trips and repeated payloads count like any other.
    """
    decoded = decode_messages(messages, keep=(*MESSAGE_KEY, "timestamp"))
    times = decoded.select(
        *MESSAGE_KEY,
        text_to_timestamp(F.col("tpep_pickup_datetime")).alias("pickup_time"),
        F.col("timestamp").cast("timestamp_ntz").alias("sent_time"),
    )
    days = F.extract(F.lit("DAY"), F.col("sent_time") - F.col("pickup_time")).cast("long")
    return times.withColumn("days_late", days).where(F.col("days_late") >= min_days)
