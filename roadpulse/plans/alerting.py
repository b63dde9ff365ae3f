"""Jobs over the alert history: enrichment, latest state and dashboard aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.text import match_key
from roadpulse.functions.timecols import hour_start, utc_day, window_start
from roadpulse.operators import alerts as al
from roadpulse.operators.enrich import enrich
from roadpulse.operators.ordered import with_prior_max, with_run_number
from roadpulse.operators.trajectory import vehicle_speed
from roadpulse.plans import common


def sensor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overheat and high-RPM alerts from engine readings in one pass."""
    return al.sensor_alerts(common.sensors(spark, tables_dir))


def dual_sensor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that raise both an overheat and a high-RPM alert."""
    both = al.OVERHEAT.fires() & al.HIGH_RPM.fires()
    return (common.sensors(spark, tables_dir).where(both)
            .select("seq", "vehicle_id", "ts", "engine_temperature", "average_rpm"))


def alerts_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert history from both inputs in one table."""
    return common.alerts(spark, tables_dir)


def alerts_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert with its vehicle's brand, driver and plate (nulls when unknown)."""
    return common.enriched_alerts(spark, tables_dir)


def latest_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's latest alert of any type."""
    return al.latest_alert(common.alerts(spark, tables_dir))


def latest_enriched_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's latest alert with brand, driver and plate.

    The latest alert is chosen first and enriched afterwards, so the join
    sees one row per vehicle instead of the whole history.
    """
    return enrich(al.latest_alert(common.alerts(spark, tables_dir)), common.dimension(spark, tables_dir))


def alert_value_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert type: alerts, vehicles, and the range and mean of alert values."""
    return common.alerts(spark, tables_dir).groupBy("alert_type").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("vehicle_id").alias("vehicles"),
        F.min("alert_value").alias("min_value"),
        F.max("alert_value").alias("max_value"),
        F.avg("alert_value").alias("avg_value"),
    )


def alerts_per_type_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and alerting vehicles per alert type and UTC hour."""
    a = common.alerts(spark, tables_dir)
    return (a.groupBy(hour_start(F.col("ts")).alias("hour_start"), "alert_type")
            .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("vehicle_id").alias("vehicles")))


def distinct_alerting_vehicles_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Alerts and an approximate distinct-vehicle count per alert type and UTC hour.

    HyperLogLog++ sketches merge map-side, so the cardinality costs a fixed
    few kilobytes per group whatever the group size.
    """
    a = common.alerts(spark, tables_dir)
    return (a.groupBy(hour_start(F.col("ts")).alias("hour_start"), "alert_type")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.approx_count_distinct("vehicle_id", rsd).alias("approx_vehicles")))


def frequent_alert_vehicles_approx(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Heavy hitters: vehicles raising more than ``share`` of all alerts.

    Per-vehicle counts combine map-side (a hot vehicle costs one partial
    counter per task); the total is a scalar subquery over those counts,
    whose exchange Spark reuses, so the alerts are computed once. The counts
    are exact, which is within any approximation bound.
    """
    per_vehicle = (common.alerts(spark, tables_dir).groupBy("vehicle_id")
                   .agg(F.count(F.lit(1)).alias("approx_alerts")))
    total = per_vehicle.agg(F.sum("approx_alerts")).scalar()
    return per_vehicle.where(F.col("approx_alerts") > total * F.lit(share))


def top_speeding_vehicles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with the most speeding alerts, with driver and plate.

    Counts are aggregated per vehicle, the top ``k`` taken with a per-task
    top-k merged once (no global sort), and only those ``k`` rows are
    enriched.
    """
    speeding = common.speeds(spark, tables_dir).where(al.SPEEDING.fires())
    per_vehicle = speeding.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("speeding_alerts"), F.max(al.SPEEDING.value()).alias("max_value"))
    top = per_vehicle.orderBy(F.desc("speeding_alerts"), F.asc("vehicle_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("speeding_alerts"), F.asc("vehicle_id"))).cast("int"))
    dim = common.dimension(spark, tables_dir).select("vehicle_id", "driver_name", "license_plate")
    return (ranked.join(dim, "vehicle_id", "left")
            .select("rank", "vehicle_id", "speeding_alerts", "max_value", "driver_name", "license_plate"))


def _dimension_keys(spark: SparkSession, tables_dir: str, column: str, key_name: str) -> DataFrame:
    dim = common.dimension(spark, tables_dir)
    return dim.select("vehicle_id", match_key(F.col(column)).alias(key_name))


def alerts_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per normalized brand and alert type; unknown vehicles form the null brand.

    Alerts are first counted per (vehicle, type), so the text normalization
    and the join touch one row per vehicle and type, not per alert.
    """
    per_vehicle = (common.alerts(spark, tables_dir).groupBy("vehicle_id", "alert_type")
                   .agg(F.count(F.lit(1)).alias("n")))
    keys = _dimension_keys(spark, tables_dir, "vehicle_brand", "brand_key")
    joined = per_vehicle.join(keys, "vehicle_id", "left")
    return (joined.groupBy("brand_key", "alert_type")
            .agg(F.sum("n").alias("alerts"), F.countDistinct("vehicle_id").alias("vehicles")))


def alerts_per_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per normalized driver name; unknown and blank drivers are left out."""
    per_vehicle = (common.alerts(spark, tables_dir).groupBy("vehicle_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.count(F.when(F.col("alert_type") == al.SPEEDING.alert_type, F.lit(1))).alias("n_speed")))
    keys = (_dimension_keys(spark, tables_dir, "driver_name", "driver_key")
            .where(F.col("driver_key").isNotNull() & (F.col("driver_key") != "")))
    joined = per_vehicle.join(keys, "vehicle_id", "inner")
    return (joined.groupBy("driver_key")
            .agg(F.sum("n").alias("alerts"), F.sum("n_speed").alias("speeding_alerts"),
                 F.countDistinct("vehicle_id").alias("vehicles")))


def fleet_hourly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: active vehicles, fixes, mean computed speed and alerts.

    The fix-side and alert-side hourly aggregates are each one row per hour,
    so joining them is cheap.
    """
    speeds = common.speeds(spark, tables_dir)
    fixes = (speeds.groupBy(hour_start(F.col("ts")).alias("hour_start"))
             .agg(F.countDistinct("vehicle_id").alias("active_vehicles"), F.count(F.lit(1)).alias("fixes"),
                  F.avg("speed_kmh").alias("avg_speed_kmh")))
    alerts = (common.alerts(spark, tables_dir).groupBy(hour_start(F.col("ts")).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("alerts")))
    joined = fixes.join(alerts, "hour_start", "full")
    return joined.select(
        "hour_start",
        F.coalesce("active_vehicles", F.lit(0)).alias("active_vehicles"),
        F.coalesce("fixes", F.lit(0)).alias("fixes"),
        "avg_speed_kmh",
        F.coalesce("alerts", F.lit(0)).alias("alerts"),
    )


def _per_vehicle_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    loc = (common.locations(spark, tables_dir).groupBy("vehicle_id")
           .agg(F.count(F.lit(1)).alias("fixes"), F.min("ts").alias("loc_first"), F.max("ts").alias("loc_last")))
    info = (common.sensors(spark, tables_dir).groupBy("vehicle_id")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("ts").alias("info_first"),
                 F.max("ts").alias("info_last")))
    return loc.join(info, "vehicle_id", "full").select(
        "vehicle_id",
        F.coalesce("fixes", F.lit(0)).alias("fixes"),
        F.coalesce("readings", F.lit(0)).alias("readings"),
        F.least("loc_first", "info_first").alias("first_ts"),
        F.greatest("loc_last", "info_last").alias("last_ts"),
    )


def vehicle_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per reporting vehicle: fixes, readings, alerts, last activity, registration."""
    activity = _per_vehicle_activity(spark, tables_dir)
    alerts = common.alerts(spark, tables_dir).groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("alerts"))
    known = common.dimension(spark, tables_dir).select("vehicle_id", F.lit(True).alias("_known"))
    return (activity.join(alerts, "vehicle_id", "left").join(known, "vehicle_id", "left")
            .select("vehicle_id", "fixes", "readings", F.coalesce("alerts", F.lit(0)).alias("alerts"), "last_ts",
                    F.coalesce("_known", F.lit(False)).alias("registered")))


def unregistered_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting vehicles without a dimension row, whose alerts stay unenriched."""
    activity = _per_vehicle_activity(spark, tables_dir)
    known = common.dimension(spark, tables_dir).select("vehicle_id")
    return (activity.join(known, "vehicle_id", "left_anti")
            .select("vehicle_id", F.col("fixes").alias("location_rows"), F.col("readings").alias("info_rows"),
                    "first_ts", "last_ts"))


def overheat_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive overheating readings per vehicle (order ts, seq).

    Every reading counts the cooler readings up to it; within a run that
    count is constant and it differs between runs, so (vehicle, count)
    names the run. One ordered pass and a partial aggregate, no per-vehicle
    gathering.
    """
    readings = common.sensors(spark, tables_dir).select("seq", "vehicle_id", "ts", "engine_temperature")
    hot = al.OVERHEAT.fires()
    numbered = with_run_number(readings.withColumn("_hot", F.coalesce(hot, F.lit(False))),
                               "vehicle_id", ["ts", "seq"], ~F.col("_hot"), "_cool_before")
    return (numbered.where(F.col("_hot"))
            .groupBy("vehicle_id", "_cool_before")
            .agg(F.min_by(F.struct("seq", "ts"), F.struct("ts", "seq")).alias("_start"),
                 F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("readings"),
                 F.max("engine_temperature").alias("max_temperature"))
            .select("vehicle_id", F.col("_start.seq").alias("start_seq"), F.col("_start.ts").alias("start_ts"),
                    "end_ts", "readings", "max_temperature"))


def sensor_window_stats(spark: SparkSession, tables_dir: str, width_ms: int = 600_000) -> DataFrame:
    """Per vehicle and ten-minute window: readings, mean and peak temperature and RPM."""
    r = common.sensors(spark, tables_dir)
    return (r.groupBy("vehicle_id", window_start(F.col("ts"), width_ms).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("engine_temperature").alias("avg_temperature"),
                 F.max("engine_temperature").alias("max_temperature"),
                 F.avg("average_rpm").alias("avg_rpm"),
                 F.max("average_rpm").alias("max_rpm")))


def alert_storms(spark: SparkSession, tables_dir: str, min_alerts: int = 10, width_ms: int = 600_000) -> DataFrame:
    """Vehicles raising more than ``min_alerts`` alerts within one ten-minute
    window, so notifications can be grouped instead of sent one by one.

    Windows are fixed ``width_ms`` ranges of device time since the epoch.
    Columns: vehicle_id, window_start, alerts, alert_types (distinct types
    in the window), first_ts, last_ts. A count per (vehicle, window), so it
    aggregates partially however chatty the vehicle.
    """
    a = common.alerts(spark, tables_dir)
    return (a.groupBy("vehicle_id", window_start(F.col("ts"), width_ms).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("alert_type").alias("alert_types"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where(F.col("alerts") > min_alerts))


def driver_speeding_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver scorecard: per normalized driver name and UTC day, the timed fixes,
    those over the limit, their share, and the vehicles driven.

    Fixes are first counted per (vehicle, day), so the dimension join and the
    text normalization see one row per vehicle and day. Vehicles without a
    dimension row or with a blank driver are left out.
    """
    s = common.speeds(spark, tables_dir).where(F.col("speed_kmh").isNotNull())
    per_vehicle_day = (s.groupBy("vehicle_id", utc_day(F.col("ts")).alias("day"))
                       .agg(F.count(F.lit(1)).alias("timed"),
                            F.count(F.when(al.SPEEDING.fires(), F.lit(1))).alias("fast")))
    keys = (_dimension_keys(spark, tables_dir, "driver_name", "driver_key")
            .where(F.col("driver_key").isNotNull() & (F.col("driver_key") != "")))
    joined = per_vehicle_day.join(keys, "vehicle_id", "inner")
    return (joined.groupBy("driver_key", "day")
            .agg(F.sum("timed").alias("timed_fixes"), F.sum("fast").alias("speeding_fixes"),
                 F.countDistinct("vehicle_id").alias("vehicles"))
            .select("driver_key", "day", "timed_fixes", "speeding_fixes",
                    (F.col("speeding_fixes") / F.col("timed_fixes")).alias("speeding_share"), "vehicles"))


def sensor_fault_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of faulty or missing engine readings per vehicle and UTC day, to flag failing sensors.

    A failing sensor sends -40 or 32767 degrees, 0 rpm, or nothing.
    """
    temperature, rpm = F.col("engine_temperature"), F.col("average_rpm")
    no_temperature = temperature.isNull() | temperature.isin(-40, 32767)
    no_rpm = rpm.isNull() | (rpm == 0)
    return (common.sensors(spark, tables_dir).groupBy("vehicle_id", utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(no_temperature).alias("temperature_faults"),
                 F.count_if(no_rpm).alias("rpm_faults"), F.count_if(no_temperature | no_rpm).alias("faulty_readings"))
            .withColumn("fault_share", F.col("faulty_readings") / F.col("readings")))


def speed_alert_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the live speeding alerts differ from the complete ones, once late fixes have arrived.

    The live job drops a fix that is not newer than all the vehicle's fixes
    before it in arrival order; the alert history orders every fix by device
    time. Alerts are 'missed' or 'spurious' in the live job, or 'changed'.
    """
    fixes = common.locations(spark, tables_dir)
    before = with_prior_max(fixes, "vehicle_id", "seq", "ts", "_before")
    accepted = before.where("_before IS NULL OR ts > _before").drop("_before")

    def side(locations: DataFrame, name: str) -> DataFrame:
        return al.speed_alerts(vehicle_speed(locations)).select(
            "source_seq", F.struct("vehicle_id", "ts", "alert_value").alias(name))

    live, complete = F.col("live"), F.col("complete")
    kind = F.when(live.isNull(), "missed").when(complete.isNull(), "spurious").otherwise("changed")
    both = side(accepted, "live").join(side(fixes, "complete"), "source_seq", "full")
    either = F.coalesce(live, complete)
    return both.where(~live["alert_value"].eqNullSafe(complete["alert_value"])).select(
        "source_seq", either["vehicle_id"].alias("vehicle_id"), either["ts"].alias("ts"), kind.alias("correction"),
        live["alert_value"].alias("live_value"), complete["alert_value"].alias("complete_value"))
