"""Speed of consecutive fixes: hand-made cases and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.alerts import SPEEDING, speed_alerts
from roadpulse.operators.trajectory import vehicle_speed
from roadpulse.sources.tables import SCHEMAS, read_locations

T0 = 1735722000000

# Two fixes of one vehicle each: (first lat, lon, ms), (second lat, lon, ms), speed, alert value.
CASES = {
    "under_limit": ((40, -3, 0), (40.01, -3, 40000), 100.075434, None),
    "over_limit": ((40, -3, 0), (40.01, -3, 30000), 133.433912, 133),
    "truncation": ((40, -3, 0), (40.0102, -3, 34000), 120.090521, 120),
    "whole_seconds": ((40, -3, 900), (40.01, -3, 31100), 129.129592, 129),
    "same_second": ((40, -3, 100), (40.01, -3, 900), None, None),
    "parked": ((40, -3, 0), (40, -3, 30000), 0.0, None),
    "due_east": ((40, -3, 0), (40, -2.99, 20000), 153.324460, 153),
    "antimeridian": ((0, 179.995, 0), (0, -179.995, 30000), 133.433912, 133),
    "missing_position": ((40, -3, 0), (None, None, 30000), None, None),
}


def fixes(spark, pairs):
    rows = []
    for vid, (a, b) in enumerate(pairs):
        for k, (lat, lon, ms) in enumerate((a, b)):
            loc = None if lat is None else (float(lat), float(lon))
            rows.append((vid * 10 + k, vid, loc, T0 + ms))
    return spark.createDataFrame(rows, SCHEMAS["vehicle_location"])


def test_golden_cases(spark):
    names = list(CASES)
    df = fixes(spark, [(CASES[n][0], CASES[n][1]) for n in names])
    speeds = {r.seq: r for r in vehicle_speed(df).collect()}
    alerts = {r.source_seq: r.alert_value for r in speed_alerts(vehicle_speed(df)).collect()}
    for vid, name in enumerate(names):
        first, second = speeds[vid * 10], speeds[vid * 10 + 1]
        assert first.speed_kmh == 0.0 and first.prev_ts is None and first.prev_latitude is None
        expected = CASES[name][2]
        if expected is None:
            assert second.speed_kmh is None, name
        else:
            assert second.speed_kmh == pytest.approx(expected, abs=1e-6), name
        assert alerts.get(vid * 10 + 1) == CASES[name][3], name


def test_millisecond_resolution(spark):
    df = fixes(spark, [CASES["whole_seconds"][:2]])
    row = vehicle_speed(df, precision="millis").where("seq = 1").first()
    assert row.speed_kmh == pytest.approx(132.550244, abs=1e-6)


def test_speed_is_symmetric_and_non_negative(spark, sf001):
    s = vehicle_speed(read_locations(spark, sf001))
    assert s.where(F.col("speed_kmh") < 0).count() == 0
    swapped = fixes(spark, [((40.01, -3, 0), (40, -3, 30000))])
    assert vehicle_speed(swapped).where("seq = 1").first().speed_kmh == pytest.approx(133.433912, abs=1e-6)


@pytest.mark.parametrize("slice_ms", [1000, 60_000])
def test_result_does_not_depend_on_slices_or_partitioning(spark, odd, slice_ms):
    locs = read_locations(spark, odd)
    base = vehicle_speed(locs).orderBy("seq").collect()
    other = vehicle_speed(locs.repartition(13, "seq"), slice_ms=slice_ms).orderBy("seq").collect()
    assert base == other


def test_speeding_rule_excludes_nan_and_null(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, None), (3, 120.0), (4, 121.5)], "seq long, speed_kmh double")
    fired = [r.seq for r in df.where(SPEEDING.fires()).collect()]
    assert fired == [4]
