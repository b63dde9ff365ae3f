"""Sensor rules, latest-alert laws and enrichment."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadpulse.operators.alerts import all_alerts, latest_alert, sensor_alerts
from roadpulse.operators.trajectory import vehicle_speed
from roadpulse.sources.tables import SCHEMAS, read_locations, read_sensors


def readings(spark, rows):
    return spark.createDataFrame([(i, 1, t, r, 1000 + i) for i, (t, r) in enumerate(rows)], SCHEMAS["vehicle_info"])


def test_sensor_rule_cases(spark):
    rows = [(210, 7500), (150, 3000), (211, 7500), (210, 7501), (249, 8999), (None, 8000), (32767, None)]
    got = sorted((r.source_seq, r.alert_type, r.alert_value) for r in sensor_alerts(readings(spark, rows)).collect())
    assert got == [(2, "ENGINE_OVERHEAT", 211), (3, "EXCESSIVE_RPM", 7501), (4, "ENGINE_OVERHEAT", 249),
                   (4, "EXCESSIVE_RPM", 8999), (5, "EXCESSIVE_RPM", 8000), (6, "ENGINE_OVERHEAT", 32767)]


def test_both_alerts_from_one_reading_latest_is_rpm(spark):
    latest = latest_alert(sensor_alerts(readings(spark, [(249, 8999)]))).collect()
    assert [r.alert_type for r in latest] == ["EXCESSIVE_RPM"]


def test_later_speeding_alert_is_latest(spark):
    alerts = spark.createDataFrame([(7, "ENGINE_OVERHEAT", 230, 100, 1), (7, "EXCESSIVE_SPEED", 150, 200, 2)],
                                   "vehicle_id long, alert_type string, alert_value int, ts long, source_seq long")
    assert alerts.count() == 2
    assert latest_alert(alerts).first().alert_type == "EXCESSIVE_SPEED"


def test_latest_alert_laws(spark, odd):
    alerts = all_alerts(vehicle_speed(read_locations(spark, odd)), read_sensors(spark, odd))
    once = latest_alert(alerts)
    assert sorted(latest_alert(once).collect()) == sorted(once.collect())
    left, right = alerts.where(F.col("source_seq") % 2 == 0), alerts.where(F.col("source_seq") % 2 == 1)
    merged = latest_alert(latest_alert(left).unionByName(latest_alert(right)))
    assert sorted(merged.collect()) == sorted(once.collect())
