"""Single-operator jobs: each exposes one building block of the speed and alert
pipeline over the whole tables, so it can be inspected and tested on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.geo import haversine_km as haversine
from roadpulse.functions.plates import license_plate as plate
from roadpulse.functions.timecols import event_time as to_instant
from roadpulse.functions.timecols import whole_seconds
from roadpulse.operators.alerts import HIGH_RPM, OVERHEAT, detect, speed_alerts
from roadpulse.operators.ordered import with_previous
from roadpulse.operators.trajectory import flatten_location as flatten
from roadpulse.operators.trajectory import previous_fix as with_previous_fix
from roadpulse.plans import common


def flatten_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes with the nested position flattened to latitude and longitude."""
    return flatten(common.locations(spark, tables_dir))


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes with their device time as a UTC instant."""
    return common.locations(spark, tables_dir).select("seq", "vehicle_id", "ts",
                                                      to_instant(F.col("ts")).alias("event_time"))


def previous_fix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fix with the same vehicle's fix before it in (ts, seq) order."""
    return with_previous_fix(flatten(common.locations(spark, tables_dir)))


def haversine_km(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance in km from each fix to the vehicle's previous fix."""
    p = with_previous_fix(flatten(common.locations(spark, tables_dir)))
    return p.select("seq", "vehicle_id", haversine(F.col("prev_latitude"), F.col("prev_longitude"),
                                                   F.col("latitude"), F.col("longitude")).alias("distance_km"))


def elapsed_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole seconds between each fix and the vehicle's previous fix."""
    fixes = common.locations(spark, tables_dir).select("seq", "vehicle_id", "ts")
    p = with_previous(fixes, "vehicle_id", ["ts", "seq"], ["ts"])
    return p.select("seq", "vehicle_id",
                    (whole_seconds(F.col("ts")) - whole_seconds(F.col("prev_ts"))).alias("elapsed_seconds"))


def alert_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeding alerts only: fixes faster than 120 km/h."""
    return speed_alerts(common.speeds(spark, tables_dir))


def alert_overheat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overheat alerts only: readings above 210 degrees."""
    return detect(common.sensors(spark, tables_dir), [OVERHEAT])


def alert_rpm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-RPM alerts only: readings above 7500 rpm."""
    return detect(common.sensors(spark, tables_dir), [HIGH_RPM])


def license_plate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The derived licence plate of every reporting vehicle id."""
    ids = (common.locations(spark, tables_dir).select("vehicle_id")
           .unionByName(common.sensors(spark, tables_dir).select("vehicle_id"))
           .where(F.col("vehicle_id").isNotNull()).distinct())
    return ids.select("vehicle_id", plate(F.col("vehicle_id")).alias("license_plate"))
