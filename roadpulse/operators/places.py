"""Fixes against zones and roads: entering and leaving, and the distance to an assigned road."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.timecols import event_time
from roadpulse.operators.legs import with_nearest_leg
from roadpulse.operators.ordered import with_previous
from roadpulse.operators.routes import ranked_points, roads
from roadpulse.session import stored_once

# Zones are looked up by grid cell: in tenths of a degree, and those over one degree wide in tens of degrees.
FINE, COARSE = 10.0, 0.1
MARGIN = 1e-9  # degrees added around a zone, far above rounding errors
SPREAD = 8  # places that share the fixes of one road, so that a busy road is the work of several tasks


def zone_edges(zones: DataFrame) -> DataFrame:
    """Each usable zone with its edges (last corner to first included) and its bounds.

    Zones with a null ring, corner or coordinate, or under three corners, are left out.
    """
    corner = F.col("ring")
    complete = F.forall(corner, lambda p: p["lat"].isNotNull() & p["lon"].isNotNull())
    usable = zones.where((F.size(corner) >= 3) & complete)
    following = F.concat(F.slice(corner, 2, F.size(corner)), F.slice(corner, 1, 1))
    edges = F.zip_with(corner, following, lambda a, b: F.struct(
        a["lat"].alias("lat1"), a["lon"].alias("lon1"), b["lat"].alias("lat2"), b["lon"].alias("lon2")))
    lats, lons = F.transform(corner, lambda p: p["lat"]), F.transform(corner, lambda p: p["lon"])
    return usable.select("zone_id", "zone_name", edges.alias("edges"),
                         F.greatest(F.array_min(lats), F.lit(-90.0)).alias("south"),
                         F.least(F.array_max(lats), F.lit(90.0)).alias("north"),
                         F.greatest(F.array_min(lons), F.lit(-180.0)).alias("west"),
                         F.least(F.array_max(lons), F.lit(180.0)).alias("east")).where("south <= north AND west <= east")


def is_inside(lat: Column, lon: Column, edges: Column) -> Column:
    """Whether a ray eastward from the position crosses an odd number of edges."""
    def crossed(e: Column) -> Column:
        at = e["lon1"] + F.try_divide((lat - e["lat1"]) * (e["lon2"] - e["lon1"]), e["lat2"] - e["lat1"])
        return ((e["lat1"] > lat) != (e["lat2"] > lat)) & (lon < at)
    return F.size(F.filter(edges, crossed)) % 2 == 1


def with_zones(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds ``zones``: id and name of every zone a fix (lat, lon) is inside.

    A fix is tested only against the zones that touch its grid cell; the
    zones are gathered per cell, so fixes are neither multiplied nor grouped.
    """
    edged = zone_edges(zones)
    wide = F.greatest(F.col("north") - F.col("south"), F.col("east") - F.col("west")) > 1
    out, near = fixes, []
    for grid, chosen in ((FINE, edged.where(~wide)), (COARSE, edged.where(wide))):
        def cell(c: str, margin: float = 0.0) -> Column:
            return F.floor((F.col(c) + margin) * grid)
        rows, columns, found = (f"_{name}_{len(near)}" for name in ("row", "column", "near"))
        cells = (chosen.withColumn(rows, F.explode(F.sequence(cell("south", -MARGIN), cell("north", MARGIN))))
                 .withColumn(columns, F.explode(F.sequence(cell("west", -MARGIN), cell("east", MARGIN))))
                 .groupBy(rows, columns).agg(F.collect_list(F.struct("zone_id", "zone_name", "edges")).alias(found)))
        out = out.withColumn(rows, cell("lat")).withColumn(columns, cell("lon")).join(cells, [rows, columns], "left")
        near.append(F.filter(found, lambda z: is_inside(F.col("lat"), F.col("lon"), z["edges"])))
    inside = F.concat(*[F.coalesce(F.transform(n, lambda z: F.struct(z["zone_id"].alias("zone_id"),
                                                                     z["zone_name"].alias("zone_name"))), F.array())
                        for n in near])
    return out.select(*fixes.columns, inside.alias("zones"))


def zone_events(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Fixes at which a vehicle enters or leaves a zone, by (ts, seq); its first fix raises nothing.

    Expects usable fixes (seq, vehicle_id, lat, lon, ts).
    """
    placed = with_zones(fixes, zones).select("seq", "vehicle_id", "ts", "zones")
    paired = with_previous(placed, "vehicle_id", ["ts", "seq"], ["ts", "zones"]).where("prev_ts IS NOT NULL")

    def events(name: str, now: str, before: str) -> Column:
        return F.transform(F.array_except(now, before), lambda z: F.struct(F.lit(name).alias("event"), z.alias("zone")))
    changes = F.concat(events("enter", "zones", "prev_zones"), events("exit", "prev_zones", "zones"))
    return (paired.select("seq", "vehicle_id", "ts", F.explode(changes).alias("e"))
            .select("seq", "e.zone.zone_id", "e.zone.zone_name", "vehicle_id", "ts", "e.event"))


def road_legs(files: DataFrame) -> DataFrame:
    """Each road (path, road) with the legs between neighbouring points, in
    kilometre order; points without a coordinate are left out, then roads with
    fewer than two points."""
    placed = ranked_points(roads(files)).select("path", "road", F.filter(
        "ordered", lambda p: p["lat"].isNotNull() & p["lon"].isNotNull()).alias("p")).where(F.size("p") >= 2)
    n = F.greatest(F.size("p") - 1, F.lit(0))  # Spark may compute this before it drops short roads
    legs = F.zip_with(F.slice("p", 1, n), F.slice("p", 2, n), lambda a, b: F.struct(
        a["lat"].alias("lat1"), a["lon"].alias("lon1"), b["lat"].alias("lat2"), b["lon"].alias("lon2")))
    return placed.select("path", "road", legs.alias("legs"))


def single_legs(roads_with_legs: DataFrame) -> DataFrame:
    """One row per leg, with its road's other columns."""
    others = [c for c in roads_with_legs.columns if c != "legs"]
    return roads_with_legs.select(*others, F.explode("legs").alias("leg")).select(*others, "leg.*")


def route_deviation(fixes: DataFrame, assignments: DataFrame, files: DataFrame) -> DataFrame:
    """Distance of each usable fix to every road its vehicle is assigned to at
    that time; null when the road is unknown or has fewer than two points.

    Fixes meet the assignments first and the road's legs only then, so legs are
    not repeated for every fix. A road's fixes are spread over SPREAD places.
    """
    known = stored_once(road_legs(files).withColumn("number", F.monotonically_increasing_id()), "road-legs")
    roads_of = assignments.join(known.select("path", "road", "number"), ["path", "road"], "left")
    at = event_time(F.col("ts"))
    in_force = (F.col("assigned_from") <= at) & (F.col("assigned_to").isNull() | (at < F.col("assigned_to")))
    share = F.pmod(F.xxhash64("seq"), F.lit(SPREAD))
    # Places below zero have no legs.
    place = F.coalesce(F.col("number") * SPREAD + share, -1 - F.pmod(F.xxhash64("seq"), F.lit(1_000_000)))
    rows = fixes.join(roads_of, "vehicle_id").where(in_force).select(
        "seq", "assignment_id", "vehicle_id", "ts", "path", "road", place.alias("place"), "lat", "lon")
    shares = F.explode(F.sequence(F.col("number") * SPREAD, F.col("number") * SPREAD + SPREAD - 1))
    found = with_nearest_leg(rows, single_legs(known.withColumn("place", shares)))
    return found.select("seq", "assignment_id", "vehicle_id", "ts", "path", "road", F.col("distance_km").alias("deviation_km"))
