"""Jobs over road-point files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import routes as rt
from roadpulse.plans import common
from roadpulse.session import run_folder


def route_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per road point, ranked within its road by kilometre marker."""
    return rt.points(common.table(spark, tables_dir, "route_files"))


def routes_usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per road and whether the road has the two points a vehicle needs."""
    return rt.usable(common.table(spark, tables_dir, "route_files"))


def route_segments(spark: SparkSession, tables_dir: str, speed_kmh: float = 110.0) -> DataFrame:
    """Consecutive-point segments of usable roads with length and travel time."""
    return rt.segments(common.table(spark, tables_dir, "route_files"), speed_kmh)


def route_load_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load road files into the point table: unparsable files are quarantined,
    roads with fewer than two points left out. Returns the point table as written."""
    out = output_dir or run_folder(spark, "route_load")
    files = common.table(spark, tables_dir, "route_files")
    (rt.parse_files(files).where(~F.col("parsed")).select("path", "modified")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    rt.points(files, min_points=2).write.mode("overwrite").parquet(f"{out}/points")
    return spark.read.parquet(f"{out}/points")
