"""Records that are made up to be wrong must not fail a job, pass as valid or delete a vehicle."""

from __future__ import annotations

import functools

from pyspark.sql import functions as F
from roadpulse.operators import routes
from roadpulse.plans import alerting, streams
from roadpulse.sources.tables import SCHEMAS


def test_a_road_that_is_no_array_makes_the_file_unparsable(spark):
    files = spark.createDataFrame([("a", '{"A": null}'), ("b", '{"B": []}')], "path string, body string")
    files = files.withColumn("modified", F.current_timestamp())
    assert {r.path: r.parsed for r in routes.parse_files(files).collect()} == {"a": False, "b": True}
    assert [r.road for r in routes.usable(files).collect()] == ["B"]


def test_absurd_clocks_have_no_hour_and_no_day(spark, tmp_path):
    readings = [(1, 7, 215, 8000, 9_223_372_036_854_775_807), (2, 7, 215, 8000, -9_223_372_036_854_775_808), (3, 7, 100, 2000, 0)]
    spark.createDataFrame(readings, SCHEMAS["vehicle_info"]).write.parquet(str(tmp_path / "vehicle_info.parquet"))
    assert alerting.sensor_fault_rates(spark, str(tmp_path)).count() == 2
    assert alerting.sensor_window_stats(spark, str(tmp_path)).count() == 2


def test_fleet_watermark_drops_late_fixes_for_any_micro_batches(spark, tmp_path):
    base = 1_700_000_000_000
    rows = [(1, 1, base), (2, 1, base + 60_000), (3, 2, base + 59_500), (4, 2, base - 3_600_000), (5, 1, base + 120_000)]
    fixes = spark.createDataFrame([(s, v, (50.0, 8.0 + s / 1000), t) for s, v, t in rows],
                                  "seq long, vehicle_id long, location struct<lat:double,lon:double>, ts long")
    found = []
    for files in (1, 5):
        folder = f"{tmp_path}/{files}"
        for i in range(files):
            part = fixes if files == 1 else fixes.where(F.col("seq") == i + 1)
            part.coalesce(1).write.mode("append").parquet(f"{folder}/vehicle_location.parquet")
        speeds = streams.speed_stream_watermark(spark, folder, max_files_per_trigger=1)
        found.append(sorted((r.seq, r.speed_kmh) for r in speeds.collect()))
    assert found[0] == found[1] and [s for s, _ in found[0]] == [1, 2, 3, 5]
