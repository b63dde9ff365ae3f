"""Kafka topics as raw records, for the topic decoder and the keyed alert sinks.

Needs Spark's Kafka connector on the classpath. The record columns (topic,
partition, offset, timestamp, key, value) are those the topic jobs expect,
so a topic dump stored as files goes through the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_topic_stream(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "earliest",
                      options: dict[str, str] | None = None) -> DataFrame:
    """Stream the raw records of ``topics`` (comma separated) from ``starting_offsets``.

    ``options`` passes ``kafka.*`` client settings such as TLS key and trust
    stores, and source limits such as ``maxOffsetsPerTrigger``, which also
    bounds how many rows of one vehicle a micro-batch can hold.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select("topic", "partition", "offset", "timestamp", "key", "value")


def write_records(records: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Append keyed records (key and value columns) to ``topic``."""
    writer = (records.selectExpr("CAST(key AS STRING) AS key", "value").write.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
