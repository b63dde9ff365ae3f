"""Declared schemas of the fleet tables and their batch and stream readers.

Schemas are declared, never inferred: a new file with a drifted type fails
the read instead of silently changing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


POSITION = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    # GPS fixes in arrival order; seq is the broker offset.
    "vehicle_location": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("location", POSITION),
        T.StructField("ts", T.LongType()),
    ]),
    # Engine readings in arrival order.
    "vehicle_info": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("engine_temperature", T.IntegerType()),
        T.StructField("average_rpm", T.IntegerType()),
        T.StructField("ts", T.LongType()),
    ]),
    # Vehicle dimension, one row per vehicle_id.
    "vehicle_description": T.StructType([
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("vehicle_brand", T.StringType()),
        T.StructField("driver_name", T.StringType()),
        T.StructField("license_plate", T.StringType()),
    ]),
    # Incoming dimension rows with the instant they took effect.
    "description_updates": T.StructType([
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("vehicle_brand", T.StringType()),
        T.StructField("driver_name", T.StringType()),
        T.StructField("license_plate", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    # Raw records of the input topics, with Kafka's column names.
    "topic_records": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]),
    # The keyed enriched-alert topic written by an earlier run.
    "alert_changelog": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    # Road-point files: road name -> array of {lat, lon, km}.
    "route_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("modified", T.TimestampType()),
    ]),
    # Named zones; the ring holds the corners of a zone's outline in order.
    "geofences": T.StructType([
        T.StructField("zone_id", T.LongType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("ring", T.ArrayType(POSITION)),
    ]),
    # Which road a vehicle is assigned to; an open assignment has no end.
    "vehicle_routes": T.StructType([
        T.StructField("assignment_id", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("road", T.StringType()),
        T.StructField("assigned_from", T.TimestampType()),
        T.StructField("assigned_to", T.TimestampType()),
    ]),
}


# Input files of one micro-batch, in bytes, unless a stream is given another limit.
MAX_BYTES_PER_TRIGGER = 1 << 30


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one fleet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vehicle_location")


def read_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vehicle_info")


def read_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vehicle_description")


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """Stream read of one fleet table from its earliest file, declared schema.

    A table stored as a folder of files is streamed file by file; a table
    stored as a single file is picked out of its folder by name. Progress is
    tracked by the checkpoint of the query that consumes the stream.

    A micro-batch takes files of up to ``max_bytes_per_trigger`` in all (at
    least one file), or ``max_files_per_trigger`` files if that is given. So a
    replay of a long history doesn't put all of a busy vehicle's rows in one
    task; the rest follows in later micro-batches, oldest files first.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    a_row = spark.read.schema(SCHEMAS[name]).parquet(path).select("_metadata.file_path").first()
    if a_row is None or not a_row.file_path.endswith(f"/{name}.parquet"):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
