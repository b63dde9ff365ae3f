"""Per-vehicle trajectories: positions, previous fix, speed, lateness, trips, distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.geo import haversine_km, usable_position
from roadpulse.functions.timecols import event_time, utc_day, whole_seconds
from roadpulse.operators.ordered import DEFAULT_SLICE_MS, with_gap_runs, with_previous, with_prior_max

SPEED_COLUMNS = ["seq", "vehicle_id", "latitude", "longitude", "prev_latitude", "prev_longitude",
                 "ts", "prev_ts", "speed_kmh"]


def flatten_location(df: DataFrame) -> DataFrame:
    """location.lat / location.lon as latitude / longitude (null with a null location)."""
    return df.select(
        "seq", "vehicle_id",
        F.col("location.lat").alias("latitude"),
        F.col("location.lon").alias("longitude"),
        "ts",
    )


def with_event_time(df: DataFrame, ts_col: str = "ts", out_col: str = "event_time") -> DataFrame:
    return df.withColumn(out_col, event_time(F.col(ts_col)))


def previous_fix(fixes: DataFrame, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Adds prev_latitude, prev_longitude and prev_ts from the same vehicle's
    fix just before in (ts, seq) order; nulls on a vehicle's first fix.

    Expects flattened fixes (seq, vehicle_id, latitude, longitude, ts).
    """
    return with_previous(fixes, "vehicle_id", ["ts", "seq"], ["latitude", "longitude", "ts"],
                         prefix="prev_", slice_ms=slice_ms)


def speed_kmh(lat, lon, prev_lat, prev_lon, ts, prev_ts, precision: str = "seconds"):
    """Speed from a fix and the one before it.

    0 on a first fix (no previous ts); null when the elapsed time is zero or
    any coordinate is null; otherwise distance / elapsed seconds * 3600.
    ``precision`` 'seconds' (the default) subtracts the whole seconds of each
    timestamp; 'millis' uses the exact millisecond difference.
    """
    if precision == "seconds":
        elapsed = (whole_seconds(ts) - whole_seconds(prev_ts)).cast("double")
    elif precision == "millis":
        elapsed = (ts - prev_ts) / 1000.0
    else:
        raise ValueError(f"precision must be 'seconds' or 'millis', not {precision!r}")
    distance = haversine_km(prev_lat, prev_lon, lat, lon)
    missing = lat.isNull() | lon.isNull() | prev_lat.isNull() | prev_lon.isNull()
    return (F.when(prev_ts.isNull(), F.lit(0.0))
            .when(missing | (elapsed == 0), F.lit(None).cast("double"))
            .otherwise(distance / elapsed * 3600.0))


def vehicle_speed(locations: DataFrame, precision: str = "seconds",
                  slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Speed of every fix from the distance and time since the vehicle's previous fix.

    One row per input row (repeated deliveries included), ordered per vehicle
    by (ts, seq). Columns: seq, vehicle_id, latitude, longitude,
    prev_latitude, prev_longitude, ts, prev_ts, speed_kmh.
    """
    paired = previous_fix(flatten_location(locations), slice_ms)
    c = F.col
    return paired.select(
        "seq", "vehicle_id", "latitude", "longitude", "prev_latitude", "prev_longitude", "ts", "prev_ts",
        speed_kmh(c("latitude"), c("longitude"), c("prev_latitude"), c("prev_longitude"),
                  c("ts"), c("prev_ts"), precision).alias("speed_kmh"),
    )


def flag_late(locations: DataFrame, delay_ms: int = 1000) -> DataFrame:
    """Arrival-order lateness audit.

    prior_max_ts is the greatest ts among the vehicle's rows that arrived
    earlier (smaller seq); a row is late when ts <= prior_max_ts - delay.
    """
    base = locations.select("seq", "vehicle_id", "ts")
    audited = with_prior_max(base, "vehicle_id", "seq", "ts", "prior_max_ts")
    late = F.coalesce(F.col("ts") <= F.col("prior_max_ts") - F.lit(delay_ms), F.lit(False))
    return audited.select("seq", "vehicle_id", "ts", "prior_max_ts", late.alias("late"))


def dedupe_fixes(locations: DataFrame) -> DataFrame:
    """One row per distinct fix (vehicle, ts, lat, lon; nulls equal): the
    first arrival, with the number of copies.

    A plain aggregate, so a fix delivered many times is combined map-side
    before the shuffle instead of gathered in one task.
    """
    key = [F.col("vehicle_id"), F.col("ts"), F.col("location.lat").alias("_lat"), F.col("location.lon").alias("_lon")]
    grouped = (locations.groupBy(*key)
               .agg(F.min_by(F.struct("seq", "location"), F.col("seq")).alias("_first"),
                    F.count(F.lit(1)).alias("copies")))
    return grouped.select(F.col("_first.seq").alias("seq"), "vehicle_id", F.col("_first.location").alias("location"),
                          "ts", "copies")


def quarantine_reason(location_col: str = "location"):
    """First failing validation of a fix's position, or null when it is usable."""
    loc = F.col(location_col)
    lat, lon = loc["lat"], loc["lon"]
    return (F.when(loc.isNull(), F.lit("null_location"))
            .when(lat.isNull() | lon.isNull(), F.lit("null_coordinate"))
            .when(~(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)), F.lit("out_of_range")))


def usable_fixes(locations: DataFrame) -> DataFrame:
    """Fixes with a usable position, flattened to (seq, vehicle_id, lat, lon, ts)."""
    return (locations
            .where(usable_position(F.col("location.lat"), F.col("location.lon")))
            .select("seq", "vehicle_id", F.col("location.lat").alias("lat"), F.col("location.lon").alias("lon"), "ts"))


def trips(locations: DataFrame, gap_ms: int = 600_000, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Split each vehicle's fixes into trips at device-time gaps over ``gap_ms``.

    A trip opens at a vehicle's first fix and at every fix more than
    ``gap_ms`` after the fix before it (order (ts, seq)). One row per trip:
    trip_no, start_ts, end_ts, fixes. The trip aggregate is partial, so a
    long trip of a chatty tracker is combined map-side.
    """
    base = locations.select("seq", "vehicle_id", "ts")
    numbered = with_gap_runs(base, "vehicle_id", ["ts", "seq"], gap_ms, "trip_no", slice_ms=slice_ms)
    return (numbered.groupBy("vehicle_id", "trip_no")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("fixes"))
            .select("vehicle_id", F.col("trip_no").cast("int").alias("trip_no"), "start_ts", "end_ts", "fixes"))


def daily_distance(locations: DataFrame, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Distance per vehicle and UTC day over consecutive usable fixes.

    Each usable fix after a vehicle's first adds the haversine distance from
    the usable fix before it, on its own day. Columns: vehicle_id, day,
    distance_km, fixes.
    """
    fixes = usable_fixes(locations)
    paired = with_previous(fixes, "vehicle_id", ["ts", "seq"], ["lat", "lon"], prefix="prev_", slice_ms=slice_ms)
    step = F.coalesce(haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")), F.lit(0.0))
    day = utc_day(F.col("ts"))
    return (paired.groupBy("vehicle_id", day.alias("day"))
            .agg(F.sum(step).alias("distance_km"), F.count(F.lit(1)).alias("fixes")))


def last_position(locations: DataFrame) -> DataFrame:
    """Each vehicle's usable fix with the greatest (ts, seq), whatever the arrival order."""
    fixes = usable_fixes(locations)
    best = (fixes.groupBy("vehicle_id")
            .agg(F.max_by(F.struct("lat", "lon", "ts", "seq"), F.struct("ts", "seq")).alias("_last")))
    return best.select("vehicle_id", "_last.lat", "_last.lon", "_last.ts", "_last.seq")


def silent_vehicles(locations: DataFrame, gap_ms: int = 900_000) -> DataFrame:
    """Vehicles whose last fix is more than ``gap_ms`` before the fleet's latest fix.

    The fleet maximum is a scalar subquery over the per-vehicle maxima (the
    same exchange, reused), so nothing is cross-joined or scanned twice.
    """
    last = locations.groupBy("vehicle_id").agg(F.max("ts").alias("last_ts"))
    reference_ts = last.agg(F.max("last_ts")).scalar()
    return (last.withColumn("silent_ms", reference_ts - F.col("last_ts"))
            .where(F.col("silent_ms") > gap_ms)
            .select("vehicle_id", "last_ts", "silent_ms"))


__all__ = [
    "SPEED_COLUMNS", "flatten_location", "with_event_time", "previous_fix", "speed_kmh", "vehicle_speed",
    "flag_late", "dedupe_fixes", "quarantine_reason", "usable_fixes", "trips", "daily_distance",
    "last_position", "silent_vehicles",
]
