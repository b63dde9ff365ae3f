"""Session views over the fleet tables and their derived tables, for SQL users.

After ``register_views(spark, tables_dir)`` the inputs (vehicle_location,
vehicle_info, vehicle_description, description_updates, topic_records,
alert_changelog, route_files) and the derived tables vehicle_speed,
vehicle_alerts, enriched_alerts and latest_alert can be queried with
``spark.sql``. Views are lazy: a query plans through them, so filters and
column selections still reach the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from roadpulse.operators.alerts import latest_alert
from roadpulse.plans import common
from roadpulse.sources.tables import SCHEMAS, read_table


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the input tables and the derived tables as temporary views; returns their names."""
    for name in SCHEMAS:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    derived = {
        "vehicle_speed": common.speeds(spark, tables_dir),
        "vehicle_alerts": common.alerts(spark, tables_dir),
        "enriched_alerts": common.enriched_alerts(spark, tables_dir),
        "latest_alert": latest_alert(common.alerts(spark, tables_dir)),
    }
    for name, df in derived.items():
        df.createOrReplaceTempView(name)
    return [*SCHEMAS, *derived]
