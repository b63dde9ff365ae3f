"""The streaming jobs: fleet alerts with keyed logs, live latest-state tables and index feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators.alerts import ALERT_COLUMNS, DETAIL_COLUMNS, all_alerts
from roadpulse.operators.enrich import enrich
from roadpulse.sources.kafka import write_records
from roadpulse.sources.replay import Feed, as_feed
from roadpulse.sources.topics import ALERT_FIELDS, ENRICHED_ALERT_FIELDS, encode_alert_records
from roadpulse.streaming.sinks import finish_batch, finished_batches, run_available, snapshot, write_batch
from roadpulse.streaming.speed import SpeedState


@dataclass(frozen=True)
class KafkaTarget:
    """Broker and client settings for publishing the keyed alert topics."""

    servers: str
    options: dict | None = None
    alert_topic: str = "vehicle-alerts"
    enriched_topic: str = "vehicle-alerts-enriched"
    alert_schema_id: int = 1
    enriched_schema_id: int = 2


@dataclass(frozen=True)
class AlertJobPaths:
    """Where one deployment of the alert job keeps its checkpoint, state and logs."""

    checkpoint: str
    alert_log: str
    enriched_log: str
    dimension_snapshots: str
    state: str
    finished: str

    @classmethod
    def under(cls, root: str) -> AlertJobPaths:
        return cls(f"{root}/checkpoint", f"{root}/vehicle_alerts", f"{root}/vehicle_alerts_enriched",
                   f"{root}/dimension", f"{root}/state", f"{root}/finished")


def start_alerts(spark: SparkSession, locations: DataFrame | Feed, sensors: DataFrame | Feed, checkpoint: str, state: str,
                 write: Callable[[DataFrame, int], None], available_now: bool = True) -> StreamingQuery:
    """Start one query over both inputs that hands each micro-batch's alerts to ``write(alerts, batch_id)``.

    Speeding comes from speeds in arrival order, continued from the fixes stored in
    ``state``; the sensor rules need no state.
    """
    inputs = {"fixes": as_feed(locations), "readings": as_feed(sensors)}
    speeds_of = SpeedState(spark, f"{state}/last_fixes")
    fixes, readings = (feed.stream.select(F.struct("*").alias(name)) for name, feed in inputs.items())

    def rows(batch: DataFrame, batch_id: int, name: str) -> DataFrame:
        return inputs[name].rows(batch.where(F.col(name).isNotNull()).select(f"{name}.*"), batch_id)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        speeds = speeds_of.speeds(rows(batch, batch_id, "fixes"), batch_id).persist()
        try:
            speeds_of.remember(speeds, batch_id)
            write(all_alerts(speeds, rows(batch, batch_id, "readings")), batch_id)
        finally:
            speeds.unpersist()
            batch.unpersist()

    both = fixes.unionByName(readings, allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def keyed(df: DataFrame) -> DataFrame:
    """Adds the record key of the keyed alert topics: compact JSON {"vehicle_id": N}."""
    return df.select(F.to_json(F.struct("vehicle_id")).alias("key"), *df.columns)


def start_fleet_alert_job(spark: SparkSession, locations: DataFrame | Feed, sensors: DataFrame | Feed,
                          dimension: DataFrame, paths: AlertJobPaths, available_now: bool = True,
                          kafka: KafkaTarget | None = None) -> StreamingQuery:
    """Start the fleet alert job as one streaming query.

    Every alert is left-joined to a dimension snapshot written when the job
    starts. Each micro-batch is written twice from one cached result: the alert log and
    the enriched alert log, both keyed by vehicle_id, each batch to its own
    folder so a retried batch replaces itself. A marker written last tells readers
    that both are complete (:func:`read_log`). With ``kafka`` set, the same
    batch is also published to the keyed alert topics as JSON keys and
    framed Avro values (at least once, as Kafka producers are).
    """
    at_start = snapshot(spark, dimension, paths.dimension_snapshots)

    def write(alerts: DataFrame, batch_id: int) -> None:
        enriched = enrich(alerts, at_start).persist()
        try:
            write_batch(keyed(enriched.select(*ALERT_COLUMNS)), paths.alert_log, batch_id)
            write_batch(keyed(enriched.select(*ALERT_COLUMNS, *DETAIL_COLUMNS)), paths.enriched_log, batch_id)
            if kafka is not None:
                publish_alerts(enriched, kafka)
            finish_batch(spark, paths.finished, batch_id)
        finally:
            enriched.unpersist()

    return start_alerts(spark, locations, sensors, paths.checkpoint, paths.state, write, available_now)


def read_log(spark: SparkSession, log: str, paths: AlertJobPaths, schema: T.StructType) -> DataFrame:
    """One of the job's logs, up to the last micro-batch that both logs have whole."""
    return finished_batches(spark, log, paths.finished, schema)


def publish_alerts(enriched_batch: DataFrame, kafka: KafkaTarget) -> None:
    """Publish one batch of enriched alerts to both keyed alert topics."""
    plain = encode_alert_records(enriched_batch, kafka.alert_topic, kafka.alert_schema_id, ALERT_FIELDS)
    full = encode_alert_records(enriched_batch, kafka.enriched_topic, kafka.enriched_schema_id,
                                ENRICHED_ALERT_FIELDS)
    write_records(plain, kafka.servers, kafka.alert_topic, kafka.options)
    write_records(full, kafka.servers, kafka.enriched_topic, kafka.options)


def run_fleet_alert_job(spark: SparkSession, locations: DataFrame | Feed, sensors: DataFrame | Feed,
                        dimension: DataFrame, paths: AlertJobPaths) -> None:
    """Run the fleet alert job over everything available now, then stop."""
    run_available(lambda: start_fleet_alert_job(spark, locations, sensors, dimension, paths))


def hourly_alert_counts(alerts: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Alerts and approximate alerting vehicles per alert type and UTC hour of a
    stream of alerts, with an event-time watermark of ``delay``.

    Run it in update mode: counts change at each trigger, and once the
    watermark passes an hour its state is dropped, so alerts arriving later
    for that hour no longer count.
    """
    timed = alerts.withColumn("event_time", F.timestamp_millis(F.col("ts"))).withWatermark("event_time", delay)
    return (timed.groupBy(F.window("event_time", "1 hour").alias("w"), "alert_type")
            .agg(F.count(F.lit(1)).alias("alerts"), F.approx_count_distinct("vehicle_id").alias("approx_vehicles"))
            .select(F.col("w.start").alias("hour_start"), "alert_type", "alerts", "approx_vehicles"))
