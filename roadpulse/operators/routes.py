"""Road-point files: parsing, ordering, usable roads and segments.

A road's points all live in one file body, i.e. in one row, so ordering and
pairing points are array operations inside that row: no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.operators.changelog import is_json_object

POINT = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("km", T.DoubleType()),
])
ROUTE_BODY = T.MapType(T.StringType(), T.ArrayType(POINT))


def parse_files(files: DataFrame) -> DataFrame:
    """Each file with its parsed roads (null when the body is not a JSON object
    of road name to array of points) and a ``parsed`` flag."""
    roads = F.from_json(F.col("body"), ROUTE_BODY, {"mode": "PERMISSIVE"})
    ok = is_json_object(F.col("body")) & F.coalesce(
        F.forall(F.map_values(roads), lambda points: points.isNotNull()), F.lit(False))
    return files.select("path", "modified", F.when(ok, roads).alias("roads"), ok.alias("parsed"))


def roads(files: DataFrame) -> DataFrame:
    """One row per road of every parsable file: path, road and its point array."""
    parsed = parse_files(files).where(F.col("parsed"))
    return parsed.select("path", F.explode("roads").alias("road", "points"))


def ranked_points(road_rows: DataFrame) -> DataFrame:
    """Points of each road in kilometre order (a missing km counts as 0, ties by
    position in the file), as an array of structs with pos and rank."""
    indexed = F.transform(F.col("points"), lambda p, i: F.struct(
        F.coalesce(p["km"], F.lit(0.0)).alias("k"), i.alias("pos"), p["km"].alias("km"),
        p["lat"].alias("lat"), p["lon"].alias("lon")))
    ordered = F.sort_array(indexed)
    return road_rows.select("path", "road", ordered.alias("ordered"))


def points(files: DataFrame, min_points: int = 1) -> DataFrame:
    """One row per point: path, road, pos (0-based in the file), rank (1-based
    in km order), km, lat, lon; roads with fewer than ``min_points`` are left out."""
    road_rows = roads(files).where(F.size("points") >= min_points)
    ranked = ranked_points(road_rows)
    return ranked.select("path", "road", F.posexplode("ordered").alias("_r", "p")).select(
        "path", "road", F.col("p.pos").cast("int").alias("pos"), (F.col("_r") + 1).cast("int").alias("rank"),
        F.col("p.km").alias("km"), F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"))


def usable(files: DataFrame, min_points: int = 2) -> DataFrame:
    """Point count per road and whether a vehicle can drive it (at least ``min_points``)."""
    return roads(files).select("path", "road", F.size("points").cast("int").alias("points"),
                               (F.size("points") >= min_points).alias("usable"))


def segments(files: DataFrame, speed_kmh: float = 110.0) -> DataFrame:
    """Segments between consecutive ranked points of each usable road.

    length_km = |km(r+1) - km(r)| with a missing km as 0; travel_seconds =
    length_km / speed_kmh * 3600 for a positive speed, else null.
    """
    ranked = ranked_points(roads(files).where(F.size("points") >= 2))
    pairs = F.transform(F.sequence(F.lit(1), F.size("ordered") - 1), lambda r: F.struct(
        r.alias("from_rank"), (r + 1).alias("to_rank"),
        F.abs(F.element_at("ordered", r + 1)["k"] - F.element_at("ordered", r)["k"]).alias("length_km")))
    exploded = ranked.select("path", "road", F.explode(pairs).alias("s"))
    travel = (F.col("s.length_km") / F.lit(speed_kmh) * 3600.0) if speed_kmh > 0 else F.lit(None).cast("double")
    return exploded.select("path", "road", F.col("s.from_rank").cast("int").alias("from_rank"),
                           F.col("s.to_rank").cast("int").alias("to_rank"), F.col("s.length_km").alias("length_km"),
                           travel.alias("travel_seconds"))
