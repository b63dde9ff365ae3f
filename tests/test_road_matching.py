"""The nearest road against a comparison with every leg."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from roadpulse.operators.road_matching import LEGS_NEAR, first_width, in_cells, match_roads
from roadpulse.plans.places import road_matching
from roadpulse.sources.tables import SCHEMAS


def nearest_of_all(lat: float, lon: float, legs: list[tuple]) -> tuple:
    """Distance and roads within a rounding error of it; legs are (path, road, lat1, lon1, lat2, lon2)."""
    ends = np.radians(np.array([leg[2:] for leg in legs]) - [lat, lon, lat, lon]) * 6371.0
    scale = np.cos(np.radians(lat))
    y1, x1, y2, x2 = ends[:, 0], ends[:, 1] * scale, ends[:, 2], ends[:, 3] * scale
    dx, dy = x2 - x1, y2 - y1
    length = dx * dx + dy * dy
    t = np.clip(-(x1 * dx + y1 * dy) / np.where(length == 0, 1, length), 0, 1)
    d = np.hypot(x1 + t * dx, y1 + t * dy)
    return d.min(), {legs[i][:2] for i in np.flatnonzero(d <= d.min() + 1e-9)}


def legs_of(rows: list) -> list[tuple]:
    roads: dict = {}
    for r in sorted(rows, key=lambda r: (r.path, r.road, r.rank)):
        if r.lat is not None and r.lon is not None:
            roads.setdefault((r.path, r.road), []).append((r.lat, r.lon))
    return [(*road, *a, *b) for road, points in roads.items() for a, b in zip(points, points[1:])]


def test_every_fix_meets_its_nearest_road(spark, data_root):
    tables = f"{data_root}/sf0.001"
    from roadpulse.plans.routes import route_points
    legs = legs_of(route_points(spark, tables).collect())
    at = {r.seq: r.location for r in spark.read.parquet(f"{tables}/vehicle_location.parquet").collect()}
    found = road_matching(spark, tables).collect()
    usable = [s for s, p in at.items() if p and None not in tuple(p) and abs(p.lat) <= 90 and abs(p.lon) <= 180]
    assert sorted(r.seq for r in found) == sorted(usable)
    for r in found:
        distance, roads = nearest_of_all(at[r.seq].lat, at[r.seq].lon, legs)
        assert abs(r.distance_km - distance) < 1e-6 and (r.path, r.road) in roads


def test_ties_long_legs_and_no_roads(spark):
    body = ('{"B": [{"lat": 0, "lon": -170, "km": 1}, {"lat": 0, "lon": 170, "km": 2}], '
            '"A": [{"lat": 0, "lon": 170, "km": 1}, {"lat": 0, "lon": -170, "km": 2}], "C": [{"lat": 5, "lon": 5}]}')
    files = spark.createDataFrame([("f", body, None)], SCHEMAS["route_files"])
    fixes = spark.createDataFrame([(1, 0.0, 0.0), (2, 5.0, 5.0), (3, -89.9, 179.0), (4, 0.0, 0.0), (5, 90.0, 0.0)],
                                  "seq long, lat double, lon double")
    found = {r.seq: r for r in match_roads(fixes, files).collect()}
    assert len(found) == 5 and all(r.road == "A" for r in found.values())
    assert abs(found[2].distance_km - 6371 * np.radians(5)) < 1e-6
    assert match_roads(fixes, files.limit(0)).where(F.col("road").isNull() & F.col("distance_km").isNull()).count() == 5
    plan = match_roads(fixes, files)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoop" not in plan


def test_dense_roads_are_met_few_at_a_time(spark):
    """10,000 short legs within half a degree: a position meets about as many as among few roads."""
    place = F.col("id")
    legs = spark.range(10_000).select((place % 100 * 0.005).alias("lat1"), (F.floor(place / 100) * 0.005).alias("lon1")).select(
        "lat1", "lon1", (F.col("lat1") + 0.001).alias("lat2"), F.col("lon1").alias("lon2"))
    width = first_width(legs, 10_000)
    cells = in_cells(legs, width).groupBy("row", "column").count()
    assert cells.agg(F.max("count")).first()[0] <= 4 * LEGS_NEAR
