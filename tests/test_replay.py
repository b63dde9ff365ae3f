"""Replays in arrival order, speeds in device-time order, and the state of streams."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import streams
from roadpulse.sources.replay import Feed, StoredFile, ranges, replay
from roadpulse.sources.tables import SCHEMAS, read_table
from roadpulse.streaming.jobs import AlertJobPaths, read_log
from roadpulse.streaming.sinks import run_available, write_batch
from roadpulse.streaming.speed import EventTimeSpeeds, start_speeds
from roadpulse.streaming.state import StateTable
from tests.conftest import assert_same_rows

T0 = 1735722000000
FIX = "seq long, vehicle_id long, lat double, lon double, ts long"


def plain_event_time_speeds(rows: list[tuple], delay: int = 1000) -> list[tuple]:
    """(seq, previous ts) of the fixes that count, by following the rule row by row."""
    latest, kept = None, []
    for seq, vehicle, ts in sorted(rows):
        if latest is None or ts > latest - delay:
            kept.append((vehicle, ts, seq))
        latest = ts if latest is None else max(latest, ts)
    kept.sort()
    return sorted((s, before[1] if before and before[0] == v else None) for before, (v, t, s) in zip([None, *kept], kept))


@pytest.fixture
def mixed(spark, data_root, tmp_path) -> str:
    """The smallest tables as four files each, none of which holds successive rows."""
    tables = f"{data_root}/sf0.001"
    for name in ("vehicle_location", "vehicle_info"):
        read_table(spark, tables, name).repartition(4).write.parquet(str(tmp_path / f"{name}.parquet"))
    read_table(spark, tables, "vehicle_description").write.parquet(str(tmp_path / "vehicle_description.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("job", [streams.speed_stream, streams.speed_stream_watermark, streams.fleet_alert_job])
def test_files_in_any_order_give_the_result_of_one_file(spark, data_root, mixed, job):
    one = job(spark, f"{data_root}/sf0.001").toPandas()
    assert_same_rows(job(spark, mixed, max_files_per_trigger=1).toPandas(), one)
    assert len(one)


def test_live_speeds_in_device_time_order(spark, data_root, mixed):
    rows = [(r.seq, r.vehicle_id, r.ts) for r in read_table(spark, f"{data_root}/sf0.001", "vehicle_location").collect()]
    found = streams.event_time_speed_stream(spark, mixed, max_files_per_trigger=2).collect()
    assert sorted((r.seq, r.prev_ts) for r in found) == plain_event_time_speeds(rows)


def test_speeds_appear_while_the_stream_runs_and_after_silence(spark, tmp_path):
    """A fix 500 ms late counts in its place; the last ones are released by silence, then older ones are late."""
    steps = [[(1, 7, 40.0, -3.0, T0), (2, 7, 40.02, -3.0, T0 + 30_000), (3, 7, 40.01, -3.0, T0 + 29_500)],
             [(4, 7, 40.03, -3.0, T0 + 60_000)], [(5, 7, 40.03, -3.0, T0 + 59_500), (6, 7, 40.04, -3.0, T0 + 90_000)]]
    source, seen, released = str(tmp_path / "in"), [], threading.Event()

    def send(rows):
        df = spark.createDataFrame(rows, FIX).select("seq", "vehicle_id", F.struct("lat", "lon").alias("location"), "ts")
        df.coalesce(1).write.mode("append").parquet(source)

    def written():
        return sorted((r.seq, None if r.prev_ts is None else r.prev_ts - T0) for r in job.written_speeds().collect())

    send(steps[0])
    job = EventTimeSpeeds(spark, spark.readStream.schema(SCHEMAS["vehicle_location"]).parquet(source), str(tmp_path / "job"),
                          silence_s=8, on_release=released.set)
    query = job.start()
    for rows in steps[1:]:
        while job.progress is None or job.progress.step <= len(seen):
            assert query.isActive
        seen.append(written())
        if len(seen) == 2:
            assert released.wait(90)
            seen.append(written())
        send(rows)
    while job.progress.step < 4:
        assert query.isActive
    while query.status["isTriggerActive"]:
        pass
    query.stop()
    assert seen[0] == [(1, None)] and (2, 29_500) in seen[1] and (3, 0) in seen[1] and (4, 30_000) in seen[2]
    assert written() == seen[2]
    assert [r.seq for r in job.held_speeds().collect()] == [6]


def test_a_replay_goes_on_with_files_added_later(spark, data_root, tmp_path):
    fixes = read_table(spark, f"{data_root}/sf0.001", "vehicle_location")
    middle = fixes.approxQuantile("seq", [0.5], 0)[0]
    out = str(tmp_path / "out")
    for part in (F.col("seq") <= middle, F.col("seq") > middle):
        fixes.where(part).repartition(2).write.mode("append").parquet(str(tmp_path / "vehicle_location.parquet"))
        run_available(lambda: start_speeds(spark, replay(spark, str(tmp_path), "vehicle_location", f"{out}/replay", max_files=1), out))
    assert_same_rows(spark.read.parquet(f"{out}/speeds/b*").drop("batch_id").toPandas(),
                     streams.speed_stream(spark, f"{data_root}/sf0.001").toPandas())


def test_ranges_hold_whole_files():
    files = [StoredFile(i, i, str(i), size) for i, size in enumerate([5, 5, 20, 1, 1])]
    assert ranges(files, None, 10) == [["0", "1"], ["2"], ["3", "4"]]
    assert ranges(files, 2, 10) == [["0", "1"], ["2", "3"], ["4"]]
    assert Feed(None).rows("rows", 3) == "rows"


def test_state_forgets_deleted_keys_and_repeats_a_batch(spark, tmp_path):
    table = StateTable(spark, str(tmp_path), "k int, v string", ["k"], merge_every=3)
    expected = {}
    for batch in range(8):
        changes = {batch % 4: f"v{batch}", None: f"n{batch}"}
        gone = (batch + 1) % 4
        rows = [(k, v, False) for k, v in changes.items()] + [(gone, None, True)]
        for _ in range(2):  # the second attempt replaces the first
            assert dict(map(tuple, table.before(batch).collect())) == expected
            table.write(spark.createDataFrame(rows, "k int, v string, deleted boolean"), batch)
        expected = {k: v for k, v in (expected | changes).items() if k != gone}
    base = spark.read.parquet(str(tmp_path / "base" / "b000000000005"))
    assert base.where("deleted").count() == 0 and base.count() <= 4


def test_readers_see_both_logs_of_a_batch_or_neither(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    paths = streams._alert_job(spark, tables, "half-written")
    before = read_log(spark, paths.alert_log, paths, streams.ALERT_SCHEMA).count()
    write_batch(spark.createDataFrame([("{}", 1, "ENGINE_OVERHEAT", 230, T0, 1)], streams.ALERT_SCHEMA), paths.alert_log, 1)
    assert read_log(spark, paths.alert_log, paths, streams.ALERT_SCHEMA).count() == before > 0
    none = AlertJobPaths.under(str(tmp_path))
    assert read_log(spark, none.alert_log, none, streams.ALERT_SCHEMA).count() == 0
