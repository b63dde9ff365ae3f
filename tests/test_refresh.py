"""A stream's dimension snapshot is reused until its TTL passes, then reloaded."""

from __future__ import annotations

from roadpulse.operators.alerts import ALERT_COLUMNS
from roadpulse.operators.dimension import DIMENSION_COLUMNS, enrich_as_of, versions
from roadpulse.plans import streams
from roadpulse.sources.tables import read_table
from roadpulse.streaming.refresh import RefreshingSnapshot, enrich_batches
from roadpulse.streaming.sinks import read_batches
from tests.conftest import assert_same_rows


def test_driver_change_seen_only_after_ttl(spark, tmp_path):
    current = {"path": str(tmp_path / "dim_v1")}
    spark.createDataFrame([(7, "Volvo", "Ana", "P7")], DIMENSION_COLUMNS).write.parquet(current["path"])
    spark.createDataFrame([(7, "Volvo", "Bo", "P7")], DIMENSION_COLUMNS).write.parquet(str(tmp_path / "dim_v2"))
    now = {"t": 0.0}
    snapshot = RefreshingSnapshot(lambda: spark.read.parquet(current["path"]), ttl_seconds=600,
                                  clock=lambda: now["t"])
    out = str(tmp_path / "out")
    write = enrich_batches(snapshot, out)
    alert = "vehicle_id long, alert_type string, alert_value int, ts long, source_seq long"
    for batch_id, (t, path) in enumerate([(0, "dim_v1"), (100, "dim_v2"), (599, "dim_v2"), (600, "dim_v2")]):
        now["t"] = t
        current["path"] = str(tmp_path / path)
        write(spark.createDataFrame([(7, "ENGINE_OVERHEAT", 230, t, batch_id)], alert), batch_id)
    rows = read_batches(spark, out, spark.createDataFrame([], alert + ", vehicle_brand string, driver_name "
                                                              "string, license_plate string").schema).collect()
    drivers = [r.driver_name for r in sorted(rows, key=lambda r: r.batch_id)]
    assert drivers == ["Ana", "Ana", "Ana", "Bo"]
    assert snapshot.loads == 2


def test_streamed_alerts_get_the_description_of_their_time(spark, data_root):
    tables = f"{data_root}/sf0.001"
    got = streams.enrich_refreshing_stream(spark, tables)
    described = versions(read_table(spark, tables, "vehicle_description"), read_table(spark, tables, "description_updates"))
    expected = enrich_as_of(streams.fleet_alert_job(spark, tables).select(*ALERT_COLUMNS), described)
    assert_same_rows(got.toPandas(), expected.toPandas())
    assert got.count() > 0
