"""Every job with reference SQL returns exactly the rows the SQL returns."""

from __future__ import annotations

import os

import pytest

from ridelake.plans import dashboard, files, ingest, models, zones
from ridelake.plans.oracles import oracle_queries
from tests.compare import assert_same_rows

JOBS = {
    "decode_trip_messages": ingest.decode_trip_messages,
    "type_trip_fields": ingest.type_trip_fields,
    "flag_trip_validity": ingest.flag_trip_validity,
    "ingest_verdict_counts": ingest.ingest_verdict_counts,
    "validation_rule_failures": ingest.validation_rule_failures,
    "ingest_rejected_trips": ingest.ingest_rejected_trips,
    "ingest_undecided_trips": ingest.ingest_undecided_trips,
    "ingest_trip_stream": ingest.ingest_trip_stream,
    "malformed_trip_messages": ingest.malformed_trip_messages,
    "repeated_trip_messages": ingest.repeated_trip_messages,
    "read_trip_file": files.read_trip_file_job,
    "count_stored_trips": files.count_stored_trips,
    "negative_duration_trips": files.negative_duration_trips,
    "repeated_stored_trips": files.repeated_stored_trips,
    "export_trips_csv": files.export_trips_csv,
    "backfill_trips_from_file": files.backfill_trips_from_file,
    "taxi_balance_by_zone_hour": files.taxi_balance_by_zone_hour,
    "read_zone_lookup": zones.read_zone_lookup,
    "read_zone_shapes": zones.read_zone_shapes,
    "enrich_trip_zones": zones.enrich_trip_zones,
    "duplicate_zone_ids": zones.duplicate_zone_ids,
    "unmatched_zone_ids": zones.unmatched_zone_ids,
    "trip_counts_by_pickup_zone": zones.trip_counts_by_pickup_zone,
    "dashboard_trip_view": dashboard.dashboard_trip_view,
    "dashboard_trip_listing": dashboard.dashboard_trip_listing,
    "dashboard_trip_metrics": dashboard.dashboard_trip_metrics,
    "dashboard_metric_tiles": dashboard.dashboard_metric_tiles,
    "dashboard_filter_options": dashboard.dashboard_filter_options,
    "trip_metrics_by_pickup_borough": dashboard.trip_metrics_by_pickup_borough,
    "trip_metrics_by_dropoff_zone": dashboard.trip_metrics_by_dropoff_zone,
    "zone_pair_trip_metrics": dashboard.zone_pair_trip_metrics,
    "trip_metrics_by_pickup_hour": dashboard.trip_metrics_by_pickup_hour,
    "trip_metrics_by_pickup_date": dashboard.trip_metrics_by_pickup_date,
    "stray_pickup_trips": files.stray_pickup_trips,
    "trip_metrics_by_payment_type": dashboard.trip_metrics_by_payment_type,
    "tip_training_rows": models.tip_training_rows,
    "tip_rate_by_pickup_borough": models.tip_rate_by_pickup_borough,
    "encode_pickup_borough": models.encode_pickup_borough,
    "tip_class_weights": models.tip_class_weights,
    "trip_calendar_features": models.trip_calendar_features,
    "fare_features": models.fare_features,
}

SQL = oracle_queries()


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, medium_dir, name):
    assert_same_rows(JOBS[name](spark, medium_dir), medium_dir, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    """The same on a small copy of the tables with NULLs, repeats and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder next to the test data")
    assert_same_rows(JOBS[name](spark, odd), odd, SQL[name])
