"""Which records of a topic a stream has seen, as ranges of successive offsets.

Replayed records are recognised however old they are, while the state grows with the
gaps in what arrived rather than with the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.operators.ordered import with_gap_runs, with_latest_state
from roadpulse.streaming.sinks import batch_path, write_batch

RANGES = "log string, offset long, last long"


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Disjoint ranges of offsets (``offset`` to ``last``) per log; those without a gap between them become one."""
    ordered = Window.partitionBy("log").orderBy("offset")
    opens = F.coalesce(F.col("offset") > F.lag("last").over(ordered) + 1, F.lit(True)).cast("int")
    numbered = ranges.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(ordered))
    return numbered.groupBy("log", "_run").agg(F.min("offset").alias("offset"), F.max("last").alias("last")).drop("_run")


class SeenOffsets:
    """The ranges seen, stored whole by every micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def before(self, batch_id: int) -> DataFrame:
        if not batch_id:
            return self.spark.createDataFrame([], RANGES)
        return self.spark.read.schema(RANGES).parquet(batch_path(self.root, batch_id - 1))

    def unseen(self, records: DataFrame, batch_id: int) -> DataFrame:
        """The records whose (topic, partition, offset) no earlier micro-batch had, each once."""
        once = records.dropDuplicates(["topic", "partition", "offset"])
        named = once.withColumn("log", F.concat_ws(":", "partition", "topic"))
        found = with_latest_state(named, self.before(batch_id), "log", "offset", "last", ["last"])
        return found.where("last IS NULL OR last < offset").select(*records.columns)

    def remember(self, offsets: DataFrame, batch_id: int) -> None:
        """Adds the (topic, partition, offset) of a micro-batch's unseen records."""
        new = offsets.select(F.concat_ws(":", "partition", "topic").alias("log"), "offset")
        runs = with_gap_runs(new, "log", ["offset"], 1, "_run").groupBy("log", "_run").agg(
            F.max("offset").alias("last"), F.min("offset").alias("offset")).select("log", "offset", "last")
        write_batch(joined_ranges(self.before(batch_id).unionByName(runs)), self.root, batch_id)
