"""Streams equal their batch counterparts, across micro-batches and restarts."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F
from roadpulse.operators.trajectory import SPEED_COLUMNS, flag_late, vehicle_speed
from roadpulse.plans import streams
from roadpulse.sources.tables import SCHEMAS, read_locations, read_table, stream_table
from roadpulse.streaming.sinks import read_batches, run_available, write_batch
from roadpulse.streaming.speed import EventTimeSpeeds, start_speeds
from tests.conftest import assert_same_rows


def stage(df, folder: str, parts: int) -> None:
    """Write ``df`` as ``parts`` files of consecutive seq ranges, oldest first."""
    bounds = df.agg(F.min("seq"), F.max("seq")).first()
    width = (bounds[1] - bounds[0]) // parts + 1
    for k in range(parts):
        lo = bounds[0] + k * width
        df.where((F.col("seq") >= lo) & (F.col("seq") < lo + width)).coalesce(1).write.mode("append") \
            .parquet(f"{folder}/vehicle_location.parquet")


def run_speeds(spark, tables: str, out: str) -> None:
    run_available(lambda: start_speeds(spark, stream_table(spark, tables, "vehicle_location", max_files_per_trigger=1), out))


def test_stream_over_micro_batches_equals_batch_over_accepted_fixes(spark, odd, tmp_path):
    locs = read_locations(spark, odd)
    stage(locs, str(tmp_path / "in"), 4)
    run_speeds(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    got = read_batches(spark, str(tmp_path / "out" / "speeds"), vehicle_speed(locs).schema)
    assert got.select("batch_id").distinct().count() == 4
    accepted = flag_late(locs, delay_ms=0).where(~F.col("late")).select("seq")
    expected = vehicle_speed(locs.join(accepted, "seq"))
    assert_same_rows(got.select(*SPEED_COLUMNS).toPandas(), expected.toPandas())


def test_pair_split_by_restart_is_emitted_once(spark, tmp_path):
    t0 = 1735722000000
    first = spark.createDataFrame([(1, 7, (40.0, -3.0), t0)], SCHEMAS["vehicle_location"])
    second = spark.createDataFrame([(2, 7, (40.01, -3.0), t0 + 30000)], SCHEMAS["vehicle_location"])
    tables, out = str(tmp_path / "in"), str(tmp_path / "out")
    first.write.parquet(f"{tables}/vehicle_location.parquet")
    run_speeds(spark, tables, out)
    second.write.mode("append").parquet(f"{tables}/vehicle_location.parquet")
    run_speeds(spark, tables, out)
    run_speeds(spark, tables, out)
    speed_schema = vehicle_speed(first).schema
    rows = sorted((r.seq, r.speed_kmh) for r in read_batches(spark, f"{out}/speeds", speed_schema).collect())
    assert rows[0] == (1, 0.0) and rows[1][0] == 2 and rows[1][1] == pytest.approx(133.433912, abs=1e-6)
    assert len(rows) == 2


def test_enrich_stream_equals_alert_job(spark, sf001):
    assert_same_rows(streams.enrich_stream(spark, sf001).toPandas(), streams.fleet_alert_job(spark, sf001).toPandas())


def test_location_index_stream_equals_batch_documents(spark, odd):
    from roadpulse.plans.trajectory import index_documents
    assert_same_rows(streams.location_index_stream(spark, odd).toPandas(), index_documents(spark, odd).toPandas())


def test_live_last_position_equals_batch(spark, odd):
    from roadpulse.plans.trajectory import last_known_position
    assert_same_rows(streams.last_position_stream(spark, odd).toPandas(), last_known_position(spark, odd).toPandas())


def test_distinct_vehicle_estimates_within_ten_percent(spark, sf001):
    from roadpulse.plans.alerting import alerts_per_type_hourly, distinct_alerting_vehicles_approx
    exact = {(r.hour_start, r.alert_type): r.vehicles for r in alerts_per_type_hourly(spark, sf001).collect()}
    for r in distinct_alerting_vehicles_approx(spark, sf001).collect():
        d = exact[(r.hour_start, r.alert_type)]
        assert abs(r.approx_vehicles - d) <= 0.1 * d and r.approx_vehicles >= 1


def test_lagging_clock_kept_per_key_dropped_by_watermark(spark, tmp_path):
    t0, hour = 1735722000000, 3_600_000
    batches = [
        [(1, 1, (40.0, -3.0), t0), (2, 1, (40.001, -3.0), t0 + 30_000)],
        [(3, 1, (40.002, -3.0), t0 + 60_000)],
        [(4, 2, (41.0, -3.0), t0 - hour), (5, 2, (41.001, -3.0), t0 - hour + 30_000)],
    ]
    tables = str(tmp_path / "in")
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS["vehicle_location"]).coalesce(1).write.mode("append") \
            .parquet(f"{tables}/vehicle_location.parquet")
        time.sleep(1.1)  # file streams take files in modification-time order
    schema = vehicle_speed(spark.createDataFrame([], SCHEMAS["vehicle_location"])).schema
    run_speeds(spark, tables, str(tmp_path / "per_key"))
    kept = {"per_key": sorted(r.seq for r in read_batches(spark, str(tmp_path / "per_key" / "speeds"), schema).collect())}
    job = EventTimeSpeeds(spark, stream_table(spark, tables, "vehicle_location", max_files_per_trigger=1), str(tmp_path / "time"))
    run_available(lambda: job.start(available_now=True))
    kept["watermark"] = sorted(r.seq for r in job.written_speeds().unionByName(job.held_speeds()).collect())
    assert kept["per_key"] == [1, 2, 3, 4, 5]
    assert kept["watermark"] == [1, 2, 3]


def stream_alerts_in_batch(spark, tables):
    """The alerts the streaming job must produce, computed in batch: speeds over
    the fixes the stream accepts (newer than every earlier fix of the vehicle)."""
    from roadpulse.operators.alerts import all_alerts
    from roadpulse.sources.tables import read_sensors
    locs = read_locations(spark, tables)
    accepted = flag_late(locs, delay_ms=0).where(~F.col("late")).select("seq")
    return all_alerts(vehicle_speed(locs.join(accepted, "seq")), read_sensors(spark, tables))


def test_latest_alert_stream_equals_batch_latest(spark, odd):
    from roadpulse.operators.alerts import latest_alert
    expected = latest_alert(stream_alerts_in_batch(spark, odd))
    assert_same_rows(streams.latest_alert_stream(spark, odd).toPandas(), expected.toPandas())


def test_hourly_counts_drop_alerts_behind_the_watermark(spark, tmp_path):
    from roadpulse.streaming.jobs import hourly_alert_counts
    t0 = 1735722000000
    schema = "vehicle_id long, alert_type string, alert_value int, ts long, source_seq long"
    # The late alert arrives two batches after the watermark passed its hour:
    # Spark drops rows behind the watermark of the batch before last.
    batches = [[(1, "ENGINE_OVERHEAT", 230, t0 + 60_000, 1)],
               [(2, "ENGINE_OVERHEAT", 231, t0 + 2 * 3_600_000, 2)],
               [(5, "ENGINE_OVERHEAT", 234, t0 + 2 * 3_600_000 + 10_000, 5)],
               [(3, "ENGINE_OVERHEAT", 232, t0 + 120_000, 3), (4, "ENGINE_OVERHEAT", 233, t0 + 2 * 3_600_000 + 1, 4)]]
    src = str(tmp_path / "alerts")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        time.sleep(1.1)  # file streams take files in modification-time order
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
    out = str(tmp_path / "out")
    counts = hourly_alert_counts(stream, "5 seconds")
    run_available(lambda: counts.writeStream.outputMode("update")
                  .foreachBatch(lambda b, i: write_batch(b, f"{out}/data", i))
                  .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    from roadpulse.streaming.sinks import latest_by_batch
    final = {r.hour_start.hour if hasattr(r.hour_start, "hour") else r.hour_start: r.alerts for r in
             latest_by_batch(read_batches(spark, f"{out}/data", counts.schema), ["hour_start", "alert_type"]).collect()}
    assert sorted(final.values()) == [1, 3]


def test_byte_limit_splits_a_table_of_files_into_batches(spark, sf001, tmp_path):
    readings = read_table(spark, sf001, "vehicle_info")
    readings.repartition(4).write.parquet(str(tmp_path / "vehicle_info.parquet"))
    stream = stream_table(spark, str(tmp_path), "vehicle_info", max_bytes_per_trigger=1)
    out = str(tmp_path / "out")
    run_available(lambda: stream.writeStream.foreachBatch(lambda rows, i: write_batch(rows, out, i))
                  .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    written = read_batches(spark, out, stream.schema)
    assert written.select("batch_id").distinct().count() == 4
    assert_same_rows(written.drop("batch_id").toPandas(), readings.toPandas())
