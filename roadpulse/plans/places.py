"""Jobs that relate positions to zones, roads and engine trouble."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import places
from roadpulse.operators.alerts import sensor_alerts
from roadpulse.operators.ordered import with_latest_state
from roadpulse.operators.road_matching import match_roads
from roadpulse.operators.trajectory import usable_fixes
from roadpulse.plans import common


def geofence_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes at which vehicles enter or leave named zones, for depot arrivals and departures."""
    return places.zone_events(usable_fixes(common.locations(spark, tables_dir)),
                              common.table(spark, tables_dir, "geofences"))


def route_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from each fix to the road its vehicle is assigned to, to spot vehicles off route."""
    return places.route_deviation(usable_fixes(common.locations(spark, tables_dir)),
                                  common.table(spark, tables_dir, "vehicle_routes"),
                                  common.table(spark, tables_dir, "route_files"))


def engine_alert_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every engine alert with the vehicle's last known position at that moment, and its age."""
    fixes = usable_fixes(common.locations(spark, tables_dir)).withColumn("fix_ts", F.col("ts"))
    found = with_latest_state(sensor_alerts(common.sensors(spark, tables_dir)), fixes, "vehicle_id", "ts", "seq",
                              ["lat", "lon", "fix_ts"])
    return found.select("alert_type", "source_seq", "vehicle_id", "alert_value", "ts", "lat", "lon",
                        (F.col("ts") - F.col("fix_ts")).alias("position_age_ms"))


def road_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The road nearest to each GPS fix and its distance, for speed and traffic figures per road."""
    found = match_roads(usable_fixes(common.locations(spark, tables_dir)), common.table(spark, tables_dir, "route_files"))
    return found.select("seq", "vehicle_id", "ts", "path", "road", "distance_km")
