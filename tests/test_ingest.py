"""Decoding, typing and validation of hand-written trip messages."""

from __future__ import annotations

import json

import pytest

from ridelake.operators import ingest as ops

# A made-up trip message; each case below changes one thing.
BASE = {
    "tpep_pickup_datetime": "2024-12-01 08:00:00",
    "tpep_dropoff_datetime": "2024-12-01 08:12:30",
    "trip_distance": "2.5",
    "fare_amount": "14.25",
    "tip_amount": "3.0",
    "passenger_count": "1.0",
    "PULocationID": "7",
    "DOLocationID": "12",
}


def _msg(**changes):
    body = dict(BASE)
    for k, v in changes.items():
        if v is KeyError:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


CASES = [
    ("base", _msg(), True),
    ("distance 0", _msg(trip_distance="0"), False),
    ("distance 100", _msg(trip_distance="100"), False),
    ("distance 99.99", _msg(trip_distance="99.99"), True),
    ("distance rounds to 100", _msg(trip_distance="99.999999"), False),
    ("fare 0", _msg(fare_amount="0"), False),
    ("fare NaN", _msg(fare_amount="NaN"), True),
    ("tip 0", _msg(tip_amount="0"), True),
    ("tip negative", _msg(tip_amount="-0.01"), False),
    ("tip blank", _msg(tip_amount=""), None),
    ("tip text", _msg(tip_amount="abc"), None),
    ("tip blank, fare 0", _msg(tip_amount="", fare_amount="0"), False),
    ("passengers blank", _msg(passenger_count=""), True),
    ("passengers 0", _msg(passenger_count="0"), True),
    ("passengers text", _msg(passenger_count="abc"), True),
    ("passengers absent", _msg(passenger_count=KeyError), False),
    ("passengers null", _msg(passenger_count=None), False),
    ("pickup blank", _msg(tpep_pickup_datetime=""), False),
    ("pickup text", _msg(tpep_pickup_datetime="not-a-date"), False),
    ("dropoff before pickup", _msg(tpep_dropoff_datetime="2024-12-01 07:59:00"), True),
    ("pickup id 7.0", _msg(PULocationID="7.0"), True),
    ("pickup id 999", _msg(PULocationID="999"), True),
    ("extra key", json.dumps({**BASE, "note": "x" * 20000}), True),
    ("distance with spaces", _msg(trip_distance=" 1.5"), True),
    ("distance exponent", _msg(trip_distance="1e2"), False),
    ("distance java suffix", _msg(trip_distance="1.5f"), None),
    ("key case differs", json.dumps({**{k: v for k, v in BASE.items() if k != "trip_distance"}, "Trip_Distance": "2"}), None),
    ("truncated", '{"tpep_pickup_datetime": "2024-12-01 08:00:00", "trip_dis', False),
    ("bad", "{bad", False),
    ("empty", "", False),
    ("array", "[1, 2]", False),
    ("object in an array", f"[{_msg()}]", False),
    ("two objects", f"{_msg()},{_msg()}", False),
    ("object, then text", f"{_msg()} x", False),
    ("object, then arrays", f"{_msg()}],[{_msg()}", False),
    ("white space around", f" \n{_msg()}\n ", True),
    ("bare NaN", _msg().replace('"2.5"', "NaN"), False),
    ("number for text", _msg().replace('"2.5"', "2.5"), True),
    ("line break after the time", _msg(tpep_pickup_datetime="2024-12-01 08:00:00\n"), False),
    ("line break before the time", _msg(tpep_pickup_datetime="\n2024-12-01 08:00:00"), False),
]


@pytest.fixture(scope="module")
def flagged(spark):
    rows = [(0, i, (text.encode("utf-8") if text is not None else None)) for i, (_, text, _) in enumerate(CASES)]
    rows.append((1, 0, None))
    messages = spark.createDataFrame(rows, "partition int, offset long, value binary")
    return {(r["partition"], r["offset"]): r for r in ops.flagged_trips(messages).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_verdict(flagged, i):
    name, _, want = CASES[i]
    assert flagged[(0, i)]["valid"] is want, name


def test_null_payload_is_rejected(flagged):
    row = flagged[(1, 0)]
    assert row["valid"] is False
    assert row["tpep_pickup_datetime"] is None and row["trip_distance"] is None


def test_duration_and_floats(flagged):
    base = flagged[(0, 0)]
    assert base["trip_duration_minutes"] == pytest.approx(12.5)
    before = flagged[(0, 19)]
    assert before["trip_duration_minutes"] == pytest.approx(-1.0)
    rounded = flagged[(0, 4)]
    assert rounded["trip_distance"] == 100.0


def test_duration_ignores_session_zone(spark):
    """Wall-clock minutes, even across a daylight-saving change in the session zone."""
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        msg = _msg(tpep_pickup_datetime="2024-03-10 01:50:00", tpep_dropoff_datetime="2024-03-10 03:10:00")
        df = spark.createDataFrame([(0, 0, msg.encode())], "partition int, offset long, value binary")
        assert ops.flagged_trips(df).first()["trip_duration_minutes"] == pytest.approx(80.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_casts_do_not_throw_without_ansi(spark):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(0, 0, _msg(trip_distance="abc", tpep_pickup_datetime="").encode())], "partition int, offset long, value binary")
        row = ops.flagged_trips(df).first()
        assert row["trip_distance"] is None and row["pickup_time"] is None and row["valid"] is False
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_branches_partition_the_input(spark, medium_dir):
    messages = spark.read.parquet(f"{medium_dir}/trip_messages.parquet")
    flagged = ops.flagged_trips(messages)
    counts = {r["verdict"]: r["messages"] for r in ops.verdict_counts(flagged).collect()}
    assert set(counts) == {"valid", "invalid", "undecided"}
    assert sum(counts.values()) == messages.count()
    assert ops.rejected_branch(flagged).count() == counts["invalid"]
    assert ops.undecided_branch(flagged).count() == counts["undecided"]


def test_malformed_reasons(spark):
    # Made-up payloads: a trip, an object without trip keys, broken text and no payload.
    rows = [
        (0, 0, _msg().encode()),
        (0, 1, b'{"note": "hello"}'),
        (0, 2, b"{bad"),
        (0, 3, b""),
        (0, 4, None),
        (0, 5, b'{"trip_distance": null}'),
        (0, 6, b"\xff\xfe{"),
    ]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary")
    got = {r["offset"]: (r["reason"], r["payload"]) for r in ops.malformed_messages(df).collect()}
    assert got[1][0] == "no_fields" and got[5][0] == "no_fields"
    assert got[2] == ("unparseable", "{bad")
    assert got[3] == ("unparseable", "")
    assert got[4] == ("null", None)
    assert got[6][0] == "unparseable" and "�" in got[6][1]
    assert 0 not in got


def test_repeated_messages_point_to_first(spark):
    from datetime import datetime

    t = datetime(2025, 4, 1, 12, 0, 0)
    rows = [
        (0, 0, b"A", t),
        (1, 0, b"A", t),
        (0, 1, b"A", datetime(2025, 4, 1, 12, 0, 1)),
        (0, 2, b"B", t),
        (0, 3, None, t),
        (0, 4, None, t),
        (0, 5, b"a", t),
    ]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary, timestamp timestamp_ntz")
    got = sorted(tuple(r) for r in ops.repeated_messages(df).collect())
    assert got == [(0, 1, 0, 0, 3), (1, 0, 0, 0, 3)]


def test_only_one_complete_json_object_is_read(spark):
    from pyspark.sql import functions as F

    from ridelake.functions.parsing import is_json_object, parse_payload

    # Made-up payloads; the flag says whether each is one complete object.
    cases = [
        ('{"fare_amount": "1"}', True),
        ('{"fare_amount": "1"}\n', True),
        ('\t{"fare_amount": "1"} ', True),
        ("{}", True),
        ('{"fare_amount": "1"}}', False),
        ('{"fare_amount": "1"}{"fare_amount": "2"}', False),
        ('{"fare_amount": "1"},{"fare_amount": "2"}', False),
        ("{'fare_amount': '1'}", False),
        ('{"fare_amount": "1"', False),
        ("", False),
        ("5", False),
        ("null", False),
        ("[]", False),
        (None, False),
    ]
    rows = spark.createDataFrame(cases, "t string, want boolean").withColumn("p", parse_payload(F.col("t")))
    got = rows.select("t", "want", is_json_object(F.col("t"), F.col("p")).alias("ok")).collect()
    assert [(r.t, bool(r.ok)) for r in got] == cases


def test_only_plain_timestamps_are_read(spark):
    from pyspark.sql import functions as F

    from ridelake.functions.parsing import text_to_timestamp

    good = ["2024-12-01 08:00:00", "2024-12-01", "2024-12-01 08:00:00.25"]
    bad = ["2024", "2024-12-1 8:0:0", "2024-12-01T08:00:00", "2024-12-01 08:00:00+05:00", "", "x"]
    rows = spark.createDataFrame([(x,) for x in good + bad], "t string")
    got = [r[0] is not None for r in rows.select(text_to_timestamp(F.col("t"))).collect()]
    assert got == [True] * len(good) + [False] * len(bad)


def test_late_messages_count_full_days(spark):
    from datetime import datetime

    # Made-up messages, all sent at noon on 3 May.
    pickups = ["2025-05-01 13:00:00", "2025-05-02 12:00:00", "2025-05-02 12:00:01", "2025-05-04 00:00:00", "soon"]
    rows = [(0, i, f'{{"tpep_pickup_datetime": "{t}"}}'.encode(), datetime(2025, 5, 3, 12)) for i, t in enumerate(pickups)]
    messages = spark.createDataFrame(rows, "partition int, offset long, value binary, timestamp timestamp_ntz")
    late = ops.late_messages(messages).select("offset", "days_late").collect()
    assert sorted(tuple(r) for r in late) == [(0, 1), (1, 1)]
