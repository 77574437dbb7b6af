"""CSV round trips, the row index, the replay sample and messages."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from ridelake.columns import TRIP_RECORD_COLUMNS
from ridelake.plans import files
from ridelake.sources.csv import read_csv_strings, with_row_index, write_csv


def _multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_csv_round_trip_is_exact(spark, medium_dir, scratch):
    target = os.path.join(scratch, "csv")
    back = files.convert_trip_file_to_csv(spark, medium_dir, target)
    original = with_row_index(spark, f"{medium_dir}/trip_records.parquet")
    assert back.schema.simpleString() == original.schema.simpleString()
    assert _multiset(back) == _multiset(original)
    with open([os.path.join(target, f) for f in sorted(os.listdir(target)) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == ",".join(["row_index", *TRIP_RECORD_COLUMNS])


def test_row_index_follows_file_order(spark, medium_dir):
    indexed = with_row_index(spark, f"{medium_dir}/trip_records.parquet")
    n = indexed.count()
    stats = indexed.agg(F.min("row_index"), F.max("row_index"), F.countDistinct("row_index")).first()
    assert tuple(stats) == (0, n - 1, n)


def test_row_index_across_files(spark, medium_dir, scratch):
    folder = os.path.join(scratch, "parts")
    rows = spark.read.parquet(f"{medium_dir}/trip_records.parquet")
    rows.limit(100).coalesce(1).write.parquet(f"{folder}/b")
    rows.limit(30).coalesce(1).write.parquet(f"{folder}/a")
    indexed = with_row_index(spark, f"{folder}/*/*.parquet")
    assert indexed.count() == 130
    smaller = spark.read.parquet(f"{folder}/a").collect()
    first = indexed.where("row_index < 30").orderBy("row_index").drop("row_index").collect()
    assert first == smaller


def test_prefix_reads_only_the_files_that_hold_it(spark, scratch):
    for name, start in (("a", 0), ("b", 100), ("c", 200)):
        spark.range(start, start + 100).coalesce(1).write.parquet(f"{scratch}/{name}")
    prefix = with_row_index(spark, f"{scratch}/*/*.parquet", first=150)
    assert sorted(tuple(r) for r in prefix.collect()) == [(i, i) for i in range(150)]
    plan = prefix._jdf.queryExecution().optimizedPlan().toString()
    assert "/b/part-" in plan and "/c/part-" not in plan
    assert with_row_index(spark, f"{scratch}/*/*.parquet", first=0).count() == 0


def test_null_mark_as_text_survives_an_export(spark, scratch):
    from ridelake.sources.csv import NULL_MARK, mark_texts, read_csv_typed, unmark_texts

    # Made-up cells that look like the mark of a missing one.
    rows = spark.createDataFrame([(1, "\\N"), (2, "\\\\N"), (3, None), (4, ""), (5, "N"), (6, "a\\N")], "k int, t string")
    write_csv(mark_texts(rows), f"{scratch}/csv", null_mark=NULL_MARK)
    back = unmark_texts(read_csv_typed(spark, f"{scratch}/csv", rows.schema, null_mark=NULL_MARK))
    assert _multiset(back) == _multiset(rows)


def test_sample_is_a_prefix(spark, medium_dir, scratch):
    sample = files.prepare_trip_sample(spark, medium_dir, n=1000, full_target=os.path.join(scratch, "f"), sample_target=os.path.join(scratch, "s"))
    indexed = with_row_index(spark, f"{medium_dir}/trip_records.parquet").where("row_index < 1000")
    assert _multiset(sample) == _multiset(indexed)


def test_producer_reads_blank_as_empty_text(spark, medium_dir, scratch):
    target = os.path.join(scratch, "csv")
    files.write_indexed_csv(spark, medium_dir, target)
    strings = read_csv_strings(spark, target, ["row_index", *TRIP_RECORD_COLUMNS])
    assert strings.where(F.col("passenger_count").isNull()).count() == 0
    blanks = strings.where(F.col("passenger_count") == "").count()
    nulls = spark.read.parquet(f"{medium_dir}/trip_records.parquet").where("passenger_count IS NULL").count()
    assert blanks == nulls


def test_export_keeps_blank_and_null_apart(spark, medium_dir, scratch):
    exported = files.export_trips_csv(spark, medium_dir, os.path.join(scratch, "export"))
    stored = spark.read.parquet(f"{medium_dir}/stored_trips.parquet")
    assert _multiset(exported) == _multiset(stored)


def test_messages_hold_every_column_as_text(spark, small_dir, scratch):
    messages = files.publish_trip_messages(spark, small_dir, n=50, target=os.path.join(scratch, "m"))
    rows = messages.collect()
    assert len(rows) == 50
    for r in rows:
        body = json.loads(r["value"])
        assert list(body) == ["row_index", *TRIP_RECORD_COLUMNS]
        assert all(isinstance(v, str) for v in body.values())
        assert body["row_index"] == str(r["row_index"])
    written = spark.read.parquet(os.path.join(scratch, "m"))
    assert written.count() == 50 and written.where("key IS NOT NULL").count() == 0


def test_backfill_rerun_adds_no_copies(spark, small_dir, scratch):
    table = os.path.join(scratch, "trips")
    first = files.backfill_trips_from_file(spark, small_dir, table).count()
    again = files.backfill_trips_from_file(spark, small_dir, table).count()
    assert first == again == spark.read.parquet(table).count()


def test_backfill_knows_a_file_under_any_spelling(spark, small_dir, scratch, monkeypatch):
    table = os.path.join(scratch, "trips")
    folder, name = os.path.split(small_dir)
    monkeypatch.chdir(folder)
    spellings = (small_dir, f"{folder}/./{name}/../{name}/", f"file://{small_dir}", f"file:{small_dir}")
    counts = {files.backfill_trips_from_file(spark, d, table).count() for d in spellings}
    assert counts == {spark.read.parquet(table).count()}


def test_export_shows_its_first_rows(spark, small_dir, scratch, capsys):
    exported = files.export_trips_csv(spark, small_dir, os.path.join(scratch, "export"))
    out = capsys.readouterr().out
    assert f"Exported {exported.count():,} trips" in out
    shown = [[cell.strip() for cell in line.strip("|").split("|")] for line in out.splitlines() if line.startswith("|")]
    stored = spark.read.parquet(f"{small_dir}/stored_trips.parquet")
    assert len(shown) == 1 + 5 and shown[0] == stored.columns
    known = {(r["tpep_pickup_datetime"], r["tpep_dropoff_datetime"], r["pulocationid"]) for r in stored.collect()}
    at = [stored.columns.index(c) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocationid")]
    assert all(tuple(row[i] for i in at) in known for row in shown[1:])


def test_backfill_keeps_loads_of_other_folders(spark, small_dir, medium_dir, scratch):
    table = os.path.join(scratch, "trips")
    counts = [files.backfill_trips_from_file(spark, d, table).count() for d in (small_dir, medium_dir, small_dir)]
    assert counts[0] == counts[2]
    assert spark.read.parquet(table).count() == counts[0] + counts[1]


def test_small_doubles_keep_their_value_as_text(spark):
    from ridelake.sources.csv import rows_as_text

    values = [1.4210854715202004e-14, 1e-30, 1e-4, 1.5e7, -2.5e-300, 1e300, 0.1]
    texts = rows_as_text(spark.createDataFrame([(v,) for v in values], "x double")).collect()
    assert [float(r[0]) for r in texts] == values


def test_missing_shape_file_gives_empty_table(spark, scratch, caplog):
    from ridelake.sources.tables import read_zone_shapes

    shapes = read_zone_shapes(spark, os.path.join(scratch, "no_such_file.parquet"))
    assert shapes.count() == 0
    assert shapes.columns == ["objectid", "locationid", "the_geom", "zone", "borough"]


def test_zone_lookup_from_geojson(spark, scratch):
    from ridelake.sources.tables import read_zone_lookup_geojson

    # A made-up feature collection: ids as text, a repeated id, a NULL borough.
    features = [
        {"type": "Feature", "properties": {"location_id": "1", "zone": "Alpha", "borough": "North"}, "geometry": None},
        {"type": "Feature", "properties": {"location_id": "2", "zone": " Beta ", "borough": None}, "geometry": None},
        {"type": "Feature", "properties": {"location_id": "2", "zone": "Gamma", "borough": "South"}, "geometry": None},
    ]
    path = os.path.join(scratch, "zones.geojson")
    with open(path, "w") as fh:
        json.dump({"type": "FeatureCollection", "features": features}, fh, indent=2)
    rows = sorted(tuple(r) for r in read_zone_lookup_geojson(spark, path).collect())
    assert rows == [(1, "Alpha", "North"), (2, " Beta ", None), (2, "Gamma", "South")]


def test_zone_shapes_from_csv(spark, medium_dir, scratch):
    from ridelake.sources.tables import read_zone_shapes

    original = spark.read.parquet(f"{medium_dir}/zone_shapes.parquet")
    target = os.path.join(scratch, "shapes_csv")
    write_csv(original, target)
    shapes = read_zone_shapes(spark, target, fmt="csv")
    want = read_zone_shapes(spark, f"{medium_dir}/zone_shapes.parquet")
    assert _multiset(shapes) == _multiset(want)
