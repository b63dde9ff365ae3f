"""The road that lies nearest to each position, exactly and without comparing all pairs.

Roads are cut into legs, and legs are entered in the cells of a grid around
them. A position looks at the legs of its own cell only. All legs within a cell's
width of it are among these, so a nearest leg within that distance is the nearest of
all. Positions without one look again in a grid of wider cells. The denser the
roads, the narrower the first cells, so that a position meets few legs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.geo import EARTH_RADIUS_KM
from roadpulse.operators.legs import with_nearest_leg
from roadpulse.operators.places import road_legs, single_legs
from roadpulse.session import stored_once

# Cell widths in degrees: each grid is STEP times as wide as the one before, and after WIDEST comes a cell for all.
STEP, WIDEST, WHOLE_EARTH = 4, 60.0, 720.0
LEGS_NEAR = 50  # legs that a position should meet in the first grid
LEGS_HELD = 100_000  # legs that one place of a wide grid should hold


def cell(degrees: Column, width: float) -> Column:
    return F.floor(degrees / width)


def ordered_legs(files: DataFrame) -> DataFrame:
    """One row per leg, from its lesser end to the greater, so that a reversed road has the same legs."""
    ends = F.sort_array(F.array(F.struct(F.col("lat1").alias("lat"), F.col("lon1").alias("lon")),
                                F.struct(F.col("lat2").alias("lat"), F.col("lon2").alias("lon"))))
    return single_legs(road_legs(files)).select("path", "road", ends.alias("e")).select(
        "path", "road", F.col("e")[0]["lat"].alias("lat1"), F.col("e")[0]["lon"].alias("lon1"),
        F.col("e")[1]["lat"].alias("lat2"), F.col("e")[1]["lon"].alias("lon2"))


def in_cells(legs: DataFrame, width: float) -> DataFrame:
    """Each leg under all cells within one cell of it. Long legs are followed piece
    by piece, so that they enter the cells along their way and not all in between their ends."""
    c = F.col
    pieces = F.greatest(F.lit(1), F.ceil(F.greatest(F.abs(c("lat2") - c("lat1")), F.abs(c("lon2") - c("lon1"))) / width))
    cut = legs.withColumn("n", pieces).withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), c("n") - 1)))

    def around(axis: str) -> Column:
        start, step = c(f"{axis}1"), (c(f"{axis}2") - c(f"{axis}1")) / c("n")
        a, b = start + step * c("i"), start + step * (c("i") + 1)
        return F.explode(F.sequence(cell(F.least(a, b), width) - 1, cell(F.greatest(a, b), width) + 1))

    return cut.withColumn("row", around("lat")).withColumn("column", around("lon")).drop("n", "i")


def first_width(legs: DataFrame, n_legs: int) -> float:
    """Cell width at which a position meets about LEGS_NEAR legs: the denser the roads, the narrower."""
    cells = legs.select(cell(F.col("lat1"), 0.1), cell(F.col("lon1"), 0.1)).distinct().count()
    return min(1.0, 0.1 / 3 * math.sqrt(LEGS_NEAR * max(1, cells) / max(1, n_legs)))


def match_roads(fixes: DataFrame, files: DataFrame) -> DataFrame:
    """Adds ``path``, ``road`` and ``distance_km`` of the nearest road to usable fixes (with lat and lon).

    Equal distances go to the least (path, road). Without any road all three are
    null. Fixes at one position are matched once.
    """
    legs = stored_once(ordered_legs(files), "road-legs")
    n_legs, matched = legs.count(), None
    waiting = stored_once(fixes.select("lat", "lon").distinct(), "positions")
    width = first_width(legs, n_legs)
    while matched is None or not waiting.isEmpty():
        width = width if width < WIDEST else WHOLE_EARTH
        # Wide cells may hold very many legs: these are dealt to several places, and positions look at each of them.
        parts = max(1, math.ceil(n_legs / LEGS_HELD)) if width >= 1 else 1
        place = (F.col("row") * 2**30 + F.col("column")) * parts + F.col("part")
        here = (waiting.withColumn("row", cell(F.col("lat"), width)).withColumn("column", cell(F.col("lon"), width))
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
        near = in_cells(legs, width).withColumn("part", F.pmod(F.xxhash64("lat1", "lon1", "lat2", "lon2"), F.lit(parts)))
        looked = with_nearest_leg(here.select(place.alias("place"), "lat", "lon"),
                                  near.select(place.alias("place"), "lat1", "lon1", "lat2", "lon2", "path", "road"),
                                  ["path", "road"])
        nearest = F.when(F.col("distance_km").isNotNull(), F.struct("distance_km", "path", "road"))
        looked = (looked.select("lat", "lon", nearest.alias("nearest")) if parts == 1
                  else looked.groupBy("lat", "lon").agg(F.min(nearest).alias("nearest")))
        looked = stored_once(looked, "looked-up-positions")
        within = EARTH_RADIUS_KM * F.cos(F.radians("lat")) * F.radians(F.lit(width)) * (1 - 1e-9)
        certain = F.lit(True) if width == WHOLE_EARTH else F.coalesce(F.col("nearest.distance_km") <= within, F.lit(False))
        found = looked.where(certain)
        matched = found if matched is None else matched.unionByName(found)
        waiting, width = looked.where(~certain).select("lat", "lon"), width * STEP
    return fixes.join(matched, ["lat", "lon"], "left").select(
        *fixes.columns, "nearest.path", "nearest.road", "nearest.distance_km")
