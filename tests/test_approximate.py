"""Approximate jobs stay inside their stated error bounds on real tables."""

from __future__ import annotations

import numpy as np

from roadpulse.plans import alerting, common, trajectory


def test_speed_percentiles_within_one_percent_rank(spark, odd):
    speeds = common.speeds(spark, odd).where("speed_kmh IS NOT NULL").select("vehicle_id", "speed_kmh").toPandas()
    by_vehicle = {vid: np.sort(g.speed_kmh.to_numpy()) for vid, g in speeds.groupby("vehicle_id")}
    rows = trajectory.speed_percentiles_approx(spark, odd).collect()
    assert len(rows) == len(by_vehicle)
    for r in rows:
        values = by_vehicle[r.vehicle_id]
        n = len(values)
        assert r.speeds == n
        for q, v in ((0.5, r.p50_kmh), (0.9, r.p90_kmh), (0.99, r.p99_kmh)):
            rank = int(np.searchsorted(values, v, side="right"))
            assert v in values and (q - 0.01) * n <= rank <= (q + 0.01) * n + 1


def test_heavy_hitters_bounds(spark, odd):
    alerts = common.alerts(spark, odd).select("vehicle_id").toPandas()
    counts = alerts.vehicle_id.value_counts()
    total = len(alerts)
    got = {r.vehicle_id: r.approx_alerts for r in alerting.frequent_alert_vehicles_approx(spark, odd).collect()}
    for vid, c in counts.items():
        if c > 0.01 * total:
            assert vid in got and abs(got[vid] - c) <= 0.001 * total
        if c < 0.009 * total:
            assert vid not in got
