"""Jobs over GPS fixes: speeds, validation, lateness, trips, distance and map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.geo import grid_cell, usable_position
from roadpulse.functions.timecols import event_time
from roadpulse.operators import trajectory as traj
from roadpulse.operators.alerts import SPEEDING
from roadpulse.operators.enrich import enrich
from roadpulse.operators.ordered import with_run_number
from roadpulse.plans.common import dimension, locations, speeds
from roadpulse.session import run_folder, stored_once


def vehicle_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed of every fix from the distance and whole seconds since the vehicle's previous fix."""
    return speeds(spark, tables_dir)


def vehicle_speed_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed of every fix with millisecond elapsed time (the optional resolution)."""
    return speeds(spark, tables_dir, precision="millis")


def speed_view_sql(spark: SparkSession, tables_dir: str, view_name: str = "vehicle_speed") -> DataFrame:
    """Register per-fix speeds as a session view and select it back with SQL.

    Users then filter the view with plain SQL, e.g.
    ``SELECT * FROM vehicle_speed WHERE speed_kmh > 120``; Catalyst inlines the
    view, so such a filter runs above the previous-fix window as usual.
    """
    speeds(spark, tables_dir).createOrReplaceTempView(view_name)
    return spark.sql(f"SELECT * FROM {view_name}")


def speeding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which drivers were speeding, when and how fast: fixes over 120 km/h with vehicle details."""
    fast = (speeds(spark, tables_dir).where(SPEEDING.fires())
            .select("seq", "vehicle_id", "ts", "speed_kmh", SPEEDING.value().alias("alert_value")))
    return enrich(fast, dimension(spark, tables_dir))


def late_rows(spark: SparkSession, tables_dir: str, delay_ms: int = 1000) -> DataFrame:
    """Arrival-order audit of late fixes against the vehicle's earlier maximum time."""
    return traj.flag_late(locations(spark, tables_dir), delay_ms)


def dedupe_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated deliveries removed: the first arrival of each distinct fix, with its copy count."""
    return traj.dedupe_fixes(locations(spark, tables_dir))


def location_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate fixes; write the clean table and the quarantine (with reasons) in one pass.

    Both tables come from a single scan written once, partitioned by
    ``valid``; the clean table is the ``valid=true`` part. Returns the
    quarantine as written.
    """
    out = output_dir or run_folder(spark, "location_quarantine")
    checked = locations(spark, tables_dir).withColumn("reason", traj.quarantine_reason())
    (checked.withColumn("valid", F.col("reason").isNull())
     .write.mode("overwrite").partitionBy("valid").parquet(f"{out}/validated"))
    written = spark.read.parquet(f"{out}/validated")
    return written.where(~F.col("valid")).select("seq", "vehicle_id", "ts", "reason")


def clean_locations(spark: SparkSession, validated_dir: str) -> DataFrame:
    """The clean location table written by :func:`location_quarantine`."""
    return spark.read.parquet(validated_dir).where(F.col("valid")).drop("valid", "reason")


def vehicle_trips(spark: SparkSession, tables_dir: str, gap_ms: int = 600_000) -> DataFrame:
    """Trips per vehicle, split where device time jumps by more than ``gap_ms``."""
    return traj.trips(locations(spark, tables_dir), gap_ms)


def vehicle_distance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance driven per vehicle and UTC day over consecutive usable fixes."""
    return traj.daily_distance(locations(spark, tables_dir))


def last_known_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's last usable position, for the fleet map."""
    return traj.last_position(locations(spark, tables_dir))


def silent_vehicles(spark: SparkSession, tables_dir: str, gap_ms: int = 900_000) -> DataFrame:
    """Vehicles whose last fix is over fifteen minutes older than the fleet's latest fix."""
    return traj.silent_vehicles(locations(spark, tables_dir), gap_ms)


def speed_histogram(spark: SparkSession, tables_dir: str, bin_kmh: int = 10) -> DataFrame:
    """Fleet-wide distribution of computed speeds in ``bin_kmh`` bins."""
    timed = speeds(spark, tables_dir).where(F.col("speed_kmh").isNotNull())
    bins = (F.floor(F.col("speed_kmh") / bin_kmh) * bin_kmh).cast("long")
    return timed.groupBy(bins.alias("bin_kmh")).agg(F.count(F.lit(1)).alias("fixes"))


def max_speed_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: fixes, timed fixes, fastest speed and fixes over the limit."""
    s = speeds(spark, tables_dir)
    return s.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count("speed_kmh").alias("timed_fixes"),
        F.max("speed_kmh").alias("max_speed_kmh"),
        F.count(F.when(SPEEDING.fires(), F.lit(1))).alias("speeding_fixes"),
    )


def speed_percentiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile speed per vehicle.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so it
    aggregates partially like any sum; relative rank error is 1/accuracy.
    """
    timed = speeds(spark, tables_dir).where(F.col("speed_kmh").isNotNull())
    q = F.percentile_approx("speed_kmh", [0.5, 0.9, 0.99], accuracy)
    return (timed.groupBy("vehicle_id")
            .agg(F.count(F.lit(1)).alias("speeds"), q.alias("_q"))
            .select("vehicle_id", "speeds", F.col("_q")[0].alias("p50_kmh"), F.col("_q")[1].alias("p90_kmh"),
                    F.col("_q")[2].alias("p99_kmh")))


def location_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes and distinct vehicles per 0.1-degree grid cell, over usable fixes."""
    fixes = traj.usable_fixes(locations(spark, tables_dir))
    return (fixes.groupBy(grid_cell(F.col("lat")).alias("lat_cell"), grid_cell(F.col("lon")).alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("fixes"), F.countDistinct("vehicle_id").alias("vehicles")))


def speeding_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeding fixes and top speed per 0.1-degree grid cell."""
    fast = (speeds(spark, tables_dir)
            .where(SPEEDING.fires() & usable_position(F.col("latitude"), F.col("longitude"))))
    return (fast.groupBy(grid_cell(F.col("latitude")).alias("lat_cell"),
                         grid_cell(F.col("longitude")).alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("speeding_fixes"), F.max("speed_kmh").alias("max_speed_kmh")))


def location_documents(locs: DataFrame) -> DataFrame:
    """Search documents for fixes with a possible position; others are dropped.

    vehicle_id as keyword text, location as a geo point, ts as a date.
    """
    return (locs.where(usable_position(F.col("location.lat"), F.col("location.lon")))
            .select("seq", F.col("vehicle_id").cast("string").alias("vehicle_id"),
                    F.struct(F.col("location.lat").alias("lat"), F.col("location.lon").alias("lon")).alias("location"),
                    event_time(F.col("ts")).alias("ts")))


def index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location records typed as search documents."""
    return location_documents(locations(spark, tables_dir))


def vehicle_idle_periods(spark: SparkSession, tables_dir: str, idle_kmh: float = 5.0) -> DataFrame:
    """Periods where a reporting vehicle stands still, for fleet utilisation.

    An idle fix is a timed fix (not a vehicle's first, speed not null) slower
    than ``idle_kmh``. A period is a maximal run of consecutive idle fixes in
    (ts, seq) order; any other fix ends it. Each fix counts the non-idle
    fixes up to it, a number shared by exactly one run, so one sliced scan and
    a partial aggregate find every period. Columns: vehicle_id, start_seq,
    start_ts, end_ts, fixes, idle_ms (end_ts - start_ts).
    """
    s = speeds(spark, tables_dir).select("seq", "vehicle_id", "ts", "prev_ts", "speed_kmh")
    idle = F.coalesce(F.col("prev_ts").isNotNull() & (F.col("speed_kmh") < idle_kmh), F.lit(False))
    numbered = with_run_number(stored_once(s.withColumn("_idle", idle), "idle_periods"), "vehicle_id", ["ts", "seq"], ~F.col("_idle"),
                               "_moving_before")
    return (numbered.where(F.col("_idle")).groupBy("vehicle_id", "_moving_before")
            .agg(F.min_by(F.struct("seq", "ts"), F.struct("ts", "seq")).alias("_start"),
                 F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("fixes"))
            .select("vehicle_id", F.col("_start.seq").alias("start_seq"), F.col("_start.ts").alias("start_ts"),
                    "end_ts", "fixes", (F.col("end_ts") - F.col("_start.ts")).alias("idle_ms")))
