"""A keyed changelog maintained as a live table from a stream of topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators.changelog import ALERT_VALUE_SCHEMA, SNAPSHOT_COLUMNS, parse_alert_records
from roadpulse.streaming.sinks import finish_batch, read_batches
from roadpulse.streaming.state import StateTable

VALUE = f"struct<{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in ALERT_VALUE_SCHEMA)}>"
RECORD = f"struct<kind: string, v: {VALUE}, partition: int, offset: bigint, timestamp: timestamp>"
# Per key the record that wins in offset order, the one that wins by time, and the partitions seen.
MARKS = f"key_id long, by_offset {RECORD}, by_time {RECORD}, first_partition int, last_partition int"
TABLE = "vehicle_id long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ALERT_VALUE_SCHEMA
                                        if f.name != "vehicle_id") + ", partition int, offset long"


def winning(marks: DataFrame) -> DataFrame:
    """One row of marks per key. Merging a record twice changes nothing, so replays need no state of their own."""
    time = F.struct("by_time.timestamp", "by_time.partition", "by_time.offset")
    return marks.groupBy("key_id").agg(
        F.max_by("by_offset", "by_offset.offset").alias("by_offset"), F.max_by("by_time", time).alias("by_time"),
        F.min("first_partition").alias("first_partition"), F.max("last_partition").alias("last_partition"))


class LiveChangelog:
    """The changelog as a stored table that each micro-batch brings up to date.

    The rows of deleted keys leave the table. What remains of such a key are marks of
    its last record, so that an older one that arrives later doesn't bring it back.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.marks = StateTable(spark, f"{root}/marks", MARKS, ["key_id"])
        self.table = StateTable(spark, f"{root}/table", TABLE, ["vehicle_id"])

    def apply(self, records: DataFrame, batch_id: int) -> None:
        record = F.struct("kind", "v", "partition", "offset", "timestamp")
        new = winning(parse_alert_records(records).where("kind != 'invalid' AND key_id IS NOT NULL").select(
            "key_id", record.alias("by_offset"), record.alias("by_time"), F.col("partition").alias("first_partition"),
            F.col("partition").alias("last_partition")))
        known = self.marks.before(batch_id).join(new.select("key_id"), "key_id", "left_semi")
        merged = winning(known.unionByName(new)).persist()
        try:
            self.marks.write(merged, batch_id)
            last = F.when(F.col("first_partition") == F.col("last_partition"), F.col("by_offset")).otherwise(F.col("by_time"))
            rows = merged.select(F.col("key_id").alias("vehicle_id"), last.alias("last"))
            self.table.write(rows.select("vehicle_id", *(F.col(f"last.v.{c}") for c in SNAPSHOT_COLUMNS[1:-2]), "last.partition",
                                         "last.offset", (F.col("last.kind") == "delete").alias("deleted")), batch_id)
        finally:
            merged.unpersist()
        finish_batch(self.spark, f"{self.root}/finished", batch_id)

    def start(self, records: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = records.writeStream.foreachBatch(self.apply).option("checkpointLocation", f"{self.root}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def rows(self) -> DataFrame:
        """The table as the last finished micro-batch left it."""
        last = read_batches(self.spark, f"{self.root}/finished", self.spark.range(0).select().schema).agg(F.max("batch_id")).first()[0]
        return self.table.before(0 if last is None else last + 1)
