"""Distances to assigned roads against a plain calculation, and carrying states forward."""

from __future__ import annotations

import json
import math

import pandas as pd

from roadpulse.operators.ordered import with_latest_state
from roadpulse.plans import places
from roadpulse.sources.tables import read_table
from tests.conftest import assert_same_rows


def distance(lat, lon, points):
    """Kilometres to the nearest point of a line, leg by leg."""
    flat = [(6371 * math.cos(math.radians(lat)) * math.radians(b - lon), 6371 * math.radians(a - lat)) for a, b in points]
    best = None
    for (x, y), (u, v) in zip(flat, flat[1:]):
        length = (u - x) ** 2 + (v - y) ** 2
        t = min(1, max(0, -(x * (u - x) + y * (v - y)) / length)) if length else 0
        d = math.hypot(x + t * (u - x), y + t * (v - y))
        best = d if best is None else min(best, d)
    return best


def road_lines(files: pd.DataFrame) -> dict:
    lines = {}
    for f in files.itertuples():
        try:
            body = json.loads(f.body)
        except ValueError:
            continue
        for road, points in body.items():
            ranked = sorted(enumerate(points), key=lambda p: (p[1].get("km") or 0, p[0]))
            lines[f.path, road] = [(p["lat"], p["lon"]) for _, p in ranked
                                   if p.get("lat") is not None and p.get("lon") is not None]
    return lines


def test_route_deviation_matches_plain_calculation(spark, data_root):
    folder = f"{data_root}/sf0.001"
    fixes, routes, files = (read_table(spark, folder, t).toPandas() for t in ("vehicle_location", "vehicle_routes", "route_files"))
    lines, expected = road_lines(files), []
    by_vehicle = {v: list(g.itertuples()) for v, g in routes.groupby("vehicle_id")}
    for f in fixes.itertuples():
        lat, lon = (f.location["lat"], f.location["lon"]) if f.location is not None else (None, None)
        if lat is None or lon is None or not (-90 <= lat <= 90 and -180 <= lon <= 180):
            continue
        at = pd.Timestamp(f.ts, unit="ms")
        for r in by_vehicle.get(f.vehicle_id, []):
            if r.assigned_from <= at and (pd.isna(r.assigned_to) or at < r.assigned_to):
                expected.append((f.seq, r.assignment_id, f.vehicle_id, f.ts, r.path, r.road,
                                 distance(lat, lon, lines.get((r.path, r.road), []))))
    assert expected
    got = places.route_deviation(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(expected, columns=list(got.columns)))


def test_latest_state_is_carried_over_slices_and_crowded_instants(spark):
    """States and rows made up for the test: many share one instant, one key is null."""
    states = [(k, t, p, f"{k}-{t}-{p}") for k in (1, 2) for t in (0, 50, 50, 10_000) for p in range(3)] + [(None, 0, 0, "none")]
    rows = [(k, t, i) for i, (k, t) in enumerate((k, t) for k in (1, 2, 3, None) for t in (-5, 0, 49, 50, 50, 9_999, 10_000, 99_999))]
    s = spark.createDataFrame(states, "k long, t long, p long, name string").distinct()
    r = spark.createDataFrame(rows, "k long, t long, id long")
    want = {}
    for k, t, i in rows:
        known = [x for x in states if x[0] is not None and x[0] == k and x[1] <= t]
        want[i] = max(known, key=lambda x: x[1:3])[3] if known else None
    for width, target in ((100, None), (100, 2), (1_000_000, 1)):
        got = with_latest_state(r, s, "k", "t", "p", ["name"], slice_ms=width, target_rows=target).collect()
        assert {x.id: x.name for x in got} == want and len(got) == len(rows)
