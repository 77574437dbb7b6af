"""The trip stream without repeats: a message that is sent again is dropped as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.columns import STORED_TRIP_COLUMNS
from ridelake.functions.parsing import text_to_zone_id
from ridelake.operators.ingest import flagged_trips, valid_branch
from ridelake.operators.zones import add_zones

# The state holds a 32-byte digest per valid trip, so it grows with the stream.
STATE_PARTITIONS = 16


def unique_trips(messages: DataFrame, lookup: DataFrame, within: str | None = None) -> DataFrame:
    """Valid trips with zones, one row for all messages with equal payload bytes.

    ``lookup`` has one row per zone id.  By default a copy is recognised however
    late it comes, for which the stream remembers a digest of every valid payload.
    With ``within`` (such as ``"7 days"``) a digest is forgotten that long after
    its send time, which bounds the state; copies further apart are then stored again.
    """
    keep = ("digest", "sent_time")
    marked = messages.select("value", F.unhex(F.sha2("value", 256)).alias("digest"), F.col("timestamp").cast("timestamp").alias("sent_time"))
    if within:
        marked = marked.withWatermark("sent_time", within)
    valid = valid_branch(flagged_trips(marked, keep))
    once = valid.dropDuplicatesWithinWatermark(["digest"]) if within else valid.dropDuplicates(["digest"])
    ids = [text_to_zone_id(F.col(c)) for c in ("pulocationid", "dolocationid")]
    return add_zones(once, lookup, *ids, broadcast_lookup=False).select(*STORED_TRIP_COLUMNS)
