"""Road-point files against a plain Python reading of the same JSON."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from roadpulse.operators import routes as rt
from roadpulse.sources.tables import read_table
from tests.conftest import assert_same_rows


def parse(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not all(isinstance(v, list) and all(isinstance(p, dict) for p in v)
                                            for v in doc.values()):
        return None
    return doc


def as_float(v):
    return None if v is None else float(v)


def brute(files: pd.DataFrame):
    points, usable, segments = [], [], []
    for _, f in files.iterrows():
        doc = parse(f.body)
        if doc is None:
            continue
        for road, pts in doc.items():
            usable.append((f.path, road, len(pts), len(pts) >= 2))
            ranked = sorted(range(len(pts)), key=lambda i: (as_float(pts[i].get("km")) or 0.0, i))
            for rank, i in enumerate(ranked, 1):
                p = pts[i]
                points.append((f.path, road, i, rank, as_float(p.get("km")), as_float(p.get("lat")),
                               as_float(p.get("lon"))))
            for r in range(1, len(ranked)):
                a, b = pts[ranked[r - 1]].get("km") or 0.0, pts[ranked[r]].get("km") or 0.0
                length = abs(float(b) - float(a))
                segments.append((f.path, road, r, r + 1, length, length / 110.0 * 3600))
    return (pd.DataFrame(points, columns=["path", "road", "pos", "rank", "km", "lat", "lon"]),
            pd.DataFrame(usable, columns=["path", "road", "points", "usable"]),
            pd.DataFrame(segments, columns=["path", "road", "from_rank", "to_rank", "length_km", "travel_seconds"]))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_routes_match_python(spark, data_root, folder):
    files = read_table(spark, f"{data_root}/{folder}", "route_files")
    points, usable, segments = brute(files.toPandas())
    assert_same_rows(rt.points(files).toPandas(), points)
    assert_same_rows(rt.usable(files).toPandas(), usable)
    assert_same_rows(rt.segments(files, 110.0).toPandas(), segments)
    assert_same_rows(rt.points(files, min_points=2).toPandas(),
                     points.merge(usable[usable.usable][["path", "road"]], on=["path", "road"]))
