"""Work of the distance jobs: what meets what, and what a task holds."""

from __future__ import annotations

import numpy as np

from roadpulse.operators import legs as lg
from roadpulse.plans import places


def test_nearest_leg_of_each_place(spark):
    """Place 2 has no legs, place 1 more legs than one step compares; equal distances go to the lesser name."""
    ends = [(1, 0.0, float(i), 1.0, float(i), name) for i in range(300) for name in ("b", "a")] + [(3, 5.0, 5.0, 5.0, 5.0, "c")]
    rows = [(1, 0.5, i + 0.25) for i in range(299)] + [(2, 0.0, 0.0), (3, 5.0, 5.0)]
    found = lg.with_nearest_leg(spark.createDataFrame(rows, "place long, lat double, lon double"),
                                spark.createDataFrame(ends, "place long, lat1 double, lon1 double, lat2 double, lon2 double, name string"),
                                ["name"]).collect()
    assert len(found) == len(rows)
    for r in found:
        want = {1: np.radians(0.25) * np.cos(np.radians(r.lat)) * 6371, 2: None, 3: 0.0}[r.place]
        assert r.name == {1: "a", 2: None, 3: "c"}[r.place]
        assert r.distance_km is None if want is None else abs(r.distance_km - want) < 1e-9
    lat, lon, lines = np.array([0.5, 0.5]), np.array([7.1, 250.2]), [np.array(x) for x in zip(*(e[1:5] for e in ends))]
    for pairs in (7, 100_000):
        best, km = lg.leg_search(pairs)(lat, lon, lines)
        assert list(best) == [14, 500] and np.allclose(km, np.radians([0.1, 0.2]) * np.cos(np.radians(0.5)) * 6371)


def test_fixes_do_not_carry_roads_through_joins(spark, data_root):
    plan = places.route_deviation(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan()
    joins = [n for n in iter_plan(plan) if n.nodeName() == "Join"]
    assert joins and not any("legs" in n.output().mkString(",") for n in joins)


def iter_plan(node):
    yield node
    for i in range(node.children().size()):
        yield from iter_plan(node.children().apply(i))
