"""Keyed alert logs over several batches, and the jobs that write logs and exports."""

from __future__ import annotations

import random

import pytest
from roadpulse.operators.alerts import latest_alert
from roadpulse.plans import alerting, common, dimension, streams, trajectory
from tests.conftest import assert_same_rows

ALERT = "vehicle_id long, alert_type string, alert_value int, ts long, source_seq long"


def place(row) -> tuple:
    return row.ts is not None, row.ts or 0, row.source_seq, row.alert_type


def test_scans_and_views_equal_the_tables(spark, odd):
    assert_same_rows(trajectory.speed_view_sql(spark, odd).toPandas(), trajectory.vehicle_speed(spark, odd).toPandas())
    assert streams.scan_locations(spark, odd).count() == common.locations(spark, odd).count()
    assert streams.scan_sensors(spark, odd).count() == common.table(spark, odd, "vehicle_info").count()


def test_streamed_exports_and_counts_equal_the_batch_jobs(spark, data_root):
    tables = f"{data_root}/sf0.001"
    columns = ["vehicle_id", "alert_type", "alert_value", "source_seq"]
    assert_same_rows(streams.sensor_alert_export_stream(spark, tables).select(*columns).toPandas(),
                     alerting.sensor_alerts(spark, tables).select(*columns).toPandas())
    hourly = streams.alerts_per_type_hourly_stream(spark, tables).agg({"alerts": "sum"}).first()[0]
    assert hourly == streams.fleet_alert_job(spark, tables).count()
