"""SQL over the registered views gives the same rows as the jobs."""

from __future__ import annotations

from roadpulse.plans import alerting, operators
from roadpulse.plans.views import register_views
from tests.conftest import assert_same_rows


def test_sql_over_views_matches_jobs(spark, odd):
    names = register_views(spark, odd)
    assert {"vehicle_speed", "vehicle_alerts", "enriched_alerts", "latest_alert", "vehicle_location"} <= set(names)
    speeding = spark.sql("""
        SELECT vehicle_id, 'EXCESSIVE_SPEED' AS alert_type, CAST(speed_kmh AS INT) AS alert_value, ts,
               seq AS source_seq
        FROM vehicle_speed WHERE speed_kmh > 120""")
    assert_same_rows(speeding.toPandas(), operators.alert_speed(spark, odd).toPandas())
    enriched = spark.sql("""
        SELECT a.*, d.vehicle_brand, d.driver_name, d.license_plate
        FROM vehicle_alerts a LEFT JOIN vehicle_description d ON a.vehicle_id = d.vehicle_id""")
    assert_same_rows(enriched.toPandas(), alerting.alerts_enriched(spark, odd).toPandas())
