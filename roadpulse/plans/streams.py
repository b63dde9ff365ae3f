"""Streaming jobs over the fleet tables, each run over everything available and returned as written.

Each run keeps its checkpoint and outputs in a new folder under the
session's ``spark.checkpoint.dir``. Inputs are read as file streams from the
earliest file with declared schemas.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.geo import usable_position
from roadpulse.functions.timecols import event_time
from roadpulse.operators.alerts import ALERT_COLUMNS, DETAIL_COLUMNS, latest_per_key, sensor_alerts
from roadpulse.operators.dimension import descriptions, enrich_as_of
from roadpulse.operators.enrich import enrich
from roadpulse.operators.trajectory import SPEED_COLUMNS
from roadpulse.plans import common
from roadpulse.plans.topics import DECODE_COLUMNS, route_of
from roadpulse.plans.trajectory import location_documents
from roadpulse.session import run_folder
from roadpulse.sources import topics as tp
from roadpulse.sources.replay import Feed, replay
from roadpulse.sources.tables import stream_table
from roadpulse.streaming.changelog import LiveChangelog
from roadpulse.streaming.jobs import AlertJobPaths, hourly_alert_counts, read_log, run_fleet_alert_job, start_alerts
from roadpulse.streaming.offsets import SeenOffsets
from roadpulse.streaming.refresh import DEFAULT_TTL_SECONDS, RefreshingSnapshot, enrich_batches
from roadpulse.streaming.sinks import batch_path, latest_by_batch, read_batches, run_available, snapshot, write_batch
from roadpulse.streaming.speed import SPEED, EventTimeSpeeds, start_speeds

ALERT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("alert_value", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("source_seq", T.LongType()),
])
ENRICHED_SCHEMA = T.StructType(ALERT_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in DETAIL_COLUMNS])


def _append_to(df: DataFrame, root: str):
    """A writer that appends each micro-batch to its own folder under ``root``."""
    return (df.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, f"{root}/data", batch_id))
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True))


def _run_append(df: DataFrame, root: str) -> None:
    run_available(lambda: _append_to(df, root).start())


def _run_update(df: DataFrame, root: str) -> None:
    """Run an update-mode aggregation; each trigger's changed rows go to their batch folder."""
    run_available(lambda: df.writeStream.outputMode("update")
                  .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{root}/data", batch_id))
                  .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())


def scan_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the location stream from its earliest row, flatten the position, add the event time."""
    root = run_folder(spark, "scan_locations")
    s = stream_table(spark, tables_dir, "vehicle_location").select(
        "seq", "vehicle_id", F.col("location.lat").alias("latitude"), F.col("location.lon").alias("longitude"),
        "ts", event_time(F.col("ts")).alias("event_time"))
    _run_append(s, root)
    return read_batches(spark, f"{root}/data", s.schema).drop("batch_id")


def scan_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the engine-reading stream from its earliest row, values unchanged."""
    root = run_folder(spark, "scan_sensors")
    s = stream_table(spark, tables_dir, "vehicle_info")
    _run_append(s, root)
    return read_batches(spark, f"{root}/data", s.schema).drop("batch_id")


def _inputs(spark: SparkSession, tables_dir: str, root: str, max_files: int | None) -> tuple[Feed, DataFrame]:
    """Locations in arrival order, on which speeds depend, and engine readings as their files come."""
    return (replay(spark, tables_dir, "vehicle_location", f"{root}/replay", max_files),
            stream_table(spark, tables_dir, "vehicle_info", max_files))


def speed_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-fix speed on the location stream with each vehicle's last accepted fix as state.

    ``max_files_per_trigger`` bounds each micro-batch; without it, 1 GB of files does.
    """
    root = run_folder(spark, "speed_stream")
    locations = replay(spark, tables_dir, "vehicle_location", f"{root}/replay", max_files_per_trigger)
    run_available(lambda: start_speeds(spark, locations, root))
    return read_batches(spark, f"{root}/speeds", spark.createDataFrame([], SPEED).schema).select(*SPEED_COLUMNS)


def speed_stream_watermark(spark: SparkSession, tables_dir: str, delay_ms: int = 1000,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-fix speed under a fleet-wide event-time watermark, over the stored history.

    In arrival order, a fix at or behind the latest time any vehicle has sent
    before, minus ``delay_ms``, is dropped; the others count in the order of their device
    times. The stored table ends, so what is still held then counts at once.
    """
    root = run_folder(spark, "speed_stream_watermark")
    locations = replay(spark, tables_dir, "vehicle_location", f"{root}/replay", max_files_per_trigger)
    job = EventTimeSpeeds(spark, locations, root, delay_ms)
    run_available(lambda: job.start(available_now=True))
    return job.written_speeds().unionByName(job.held_speeds())


def event_time_speed_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live per-fix speed in device-time order.

    A fix's speed is written once no earlier fix can follow; after five seconds
    without input, all held fixes are released. The job runs like on a live stream and is stopped then.
    """
    root = run_folder(spark, "event_time_speed_stream")
    locations = replay(spark, tables_dir, "vehicle_location", f"{root}/replay", max_files_per_trigger)
    released = threading.Event()
    job = EventTimeSpeeds(spark, locations, root, on_release=released.set)
    query = job.start()
    while query.isActive and (not released.wait(0.5) or query.status["isTriggerActive"]):
        pass
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return job.written_speeds()


def _alert_job(spark: SparkSession, tables_dir: str, job: str, max_files_per_trigger: int | None = None
               ) -> AlertJobPaths:
    root = run_folder(spark, job)
    paths = AlertJobPaths.under(root)
    run_fleet_alert_job(spark, *_inputs(spark, tables_dir, root, max_files_per_trigger),
                        common.dimension(spark, tables_dir), paths)
    return paths


def fleet_alert_job(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming alert job: both keyed logs written; returns the enriched log."""
    paths = _alert_job(spark, tables_dir, "fleet_alert_job", max_files_per_trigger)
    return read_log(spark, paths.enriched_log, paths, ENRICHED_SCHEMA).select(*ALERT_COLUMNS, *DETAIL_COLUMNS)


def enrich_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming alerts enriched from a dimension snapshot loaded when the stream starts."""
    root = run_folder(spark, "enrich_stream")
    described = snapshot(spark, common.dimension(spark, tables_dir), f"{root}/dimension")
    run_available(lambda: start_alerts(
        spark, *_inputs(spark, tables_dir, root, None), f"{root}/checkpoint", f"{root}/state",
        lambda alerts, batch_id: write_batch(enrich(alerts, described), f"{root}/data", batch_id)))
    return read_batches(spark, f"{root}/data", ENRICHED_SCHEMA).select(*ALERT_COLUMNS, *DETAIL_COLUMNS)


def enrich_refreshing_stream(spark: SparkSession, tables_dir: str, ttl_seconds: float = DEFAULT_TTL_SECONDS,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming alerts with the description in force at their event time.

    The descriptions are loaded again by the first micro-batch after they are
    ``ttl_seconds`` old, so a live alert misses no older change.
    """
    root = run_folder(spark, "enrich_refreshing_stream")
    described = RefreshingSnapshot(lambda: descriptions(common.dimension(spark, tables_dir),
                                                        common.table(spark, tables_dir, "description_updates")),
                                   ttl_seconds)
    run_available(lambda: start_alerts(
        spark, *_inputs(spark, tables_dir, root, max_files_per_trigger), f"{root}/checkpoint", f"{root}/state",
        enrich_batches(described, f"{root}/data", enrich_as_of)))
    return read_batches(spark, f"{root}/data", ENRICHED_SCHEMA).select(*ALERT_COLUMNS, *DETAIL_COLUMNS)


def latest_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest alert per vehicle, kept up to date over the alert log the alert job writes.

    A second query reads the alert log as a stream and keeps max_by state
    per vehicle in update mode, emitting changed vehicles at each trigger.
    """
    paths = _alert_job(spark, tables_dir, "latest_alert_stream")
    root = run_folder(spark, "latest_alert_state")
    log_schema = T.StructType(ALERT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    log = spark.readStream.schema(log_schema).parquet(f"{paths.alert_log}/b*")
    latest = latest_per_key(log.select(*ALERT_COLUMNS), "vehicle_id", ["ts", "source_seq", "alert_type"])
    _run_update(latest, root)
    return latest_by_batch(read_batches(spark, f"{root}/data", latest.schema), "vehicle_id").select(*ALERT_COLUMNS)


def sensor_alert_export_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stateless path from engine readings to alert documents: rules, enrichment, typing, append."""
    root = run_folder(spark, "sensor_alert_index")
    dimension = snapshot(spark, common.dimension(spark, tables_dir), f"{root}/dimension")
    alerts = enrich(sensor_alerts(stream_table(spark, tables_dir, "vehicle_info")), dimension)
    docs = alerts.select("vehicle_id", "alert_type", "alert_value", event_time(F.col("ts")).alias("ts"), "source_seq",
                         *DETAIL_COLUMNS)
    run_available(lambda: docs.writeStream.format("json").option("path", f"{root}/index")
                  .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    return spark.read.schema(docs.schema).json(f"{root}/index")


def location_index_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location documents appended to the location index as the stream arrives."""
    root = run_folder(spark, "location_index")
    docs = location_documents(stream_table(spark, tables_dir, "vehicle_location"))
    run_available(lambda: docs.writeStream.format("json").option("path", f"{root}/index")
                  .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    return spark.read.schema(docs.schema).json(f"{root}/index")


def last_position_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live last known usable position per vehicle (update mode, max_by state)."""
    root = run_folder(spark, "last_position")
    locs = stream_table(spark, tables_dir, "vehicle_location")
    usable = locs.where(usable_position(F.col("location.lat"), F.col("location.lon"))).select(
        "vehicle_id", F.col("location.lat").alias("lat"), F.col("location.lon").alias("lon"), "ts", "seq")
    latest = latest_per_key(usable, "vehicle_id", ["ts", "seq"])
    _run_update(latest, root)
    return latest_by_batch(read_batches(spark, f"{root}/data", latest.schema), "vehicle_id")


def alerts_per_type_hourly_stream(spark: SparkSession, tables_dir: str, delay: str = "5 seconds") -> DataFrame:
    """Hourly alert counts per type over the enriched alert log, with a five-second watermark.

    Counts update at each trigger; once the watermark passes an hour, its
    state is dropped and later alerts for it no longer count.
    """
    paths = _alert_job(spark, tables_dir, "alerts_hourly_stream")
    root = run_folder(spark, "alerts_hourly_state")
    log_schema = T.StructType(ENRICHED_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    hourly = hourly_alert_counts(spark.readStream.schema(log_schema).parquet(f"{paths.enriched_log}/b*"), delay)
    _run_update(hourly, root)
    return latest_by_batch(read_batches(spark, f"{root}/data", hourly.schema), ["hour_start", "alert_type"])


def changelog_snapshot_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The enriched-alert changelog kept as a live table from its record stream."""
    live = LiveChangelog(spark, run_folder(spark, "changelog_live"))
    run_available(lambda: live.start(stream_table(spark, tables_dir, "alert_changelog", max_files_per_trigger)))
    return live.rows()


def decode_topic_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode the raw input topics continuously; typed rows per schema, a quarantine for the rest.

    Records already seen (same topic, partition, offset) are dropped, however long ago they came.
    """
    root = run_folder(spark, "decode_stream")
    seen = SeenOffsets(spark, f"{root}/seen")

    def decode(records: DataFrame, batch_id: int) -> None:
        decoded = tp.decode_records(seen.unseen(records, batch_id)).select(*DECODE_COLUMNS)
        write_batch(decoded.withColumn("route", route_of(F.col("status"), F.col("schema_id"))), f"{root}/data", batch_id)
        seen.remember(spark.read.parquet(batch_path(f"{root}/data", batch_id)), batch_id)

    records = stream_table(spark, tables_dir, "topic_records", max_files_per_trigger)
    run_available(lambda: records.writeStream.foreachBatch(decode).option("checkpointLocation", f"{root}/checkpoint")
                  .trigger(availableNow=True).start())
    return spark.read.parquet(f"{root}/data/b*").select(*DECODE_COLUMNS)
