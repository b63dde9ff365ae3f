"""What a streaming job remembers between micro-batches, as tables in shared storage.

A micro-batch reads the state its predecessors left as an ordinary DataFrame, so
it can use any batch operator, and a busy key is spread over tasks like in a batch job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.streaming.sinks import BATCH_COLUMN, batch_path, latest_by_batch, write_batch

DELETED = "deleted"
# Every so many micro-batches, the changes are merged into a new base table.
MERGE_EVERY = 10


class StateTable:
    """A keyed table that micro-batches change.

    Each micro-batch writes the rows it changes to a folder of its own; every
    ``merge_every``-th also writes the whole table, so that a reader needs one base and few changes. A row with
    ``deleted`` set removes its key, and the next base no longer has it. Where
    everything lies follows from the micro-batch's number alone: one that is
    tried again reads what it read at first and replaces what it wrote.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str, keys: Sequence[str],
                 merge_every: int = MERGE_EVERY):
        parsed = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self.spark, self.root, self.keys, self.merge_every = spark, root, list(keys), merge_every
        self.columns = parsed.names
        self.schema = T.StructType([*parsed.fields, T.StructField(DELETED, T.BooleanType()),
                                    T.StructField(BATCH_COLUMN, T.LongType())])

    def before(self, batch_id: int) -> DataFrame:
        """The table as the micro-batches before ``batch_id`` left it."""
        base = batch_id - batch_id % self.merge_every
        paths = [batch_path(f"{self.root}/base", base - 1)] if base else []
        paths += [batch_path(f"{self.root}/changes", i) for i in range(base, batch_id)]
        if not paths:
            return self.spark.createDataFrame([], self.schema).select(*self.columns)
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        return latest_by_batch(rows, self.keys).where(~F.col(DELETED)).select(*self.columns)

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Stores the rows that micro-batch ``batch_id`` changes, one per key."""
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        write_batch(changes.select(*self.columns, DELETED), f"{self.root}/changes", batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            changed = self.spark.read.schema(self.schema).parquet(batch_path(f"{self.root}/changes", batch_id))
            earlier = self.before(batch_id).withColumns({DELETED: F.lit(False), BATCH_COLUMN: F.lit(-1).cast("long")})
            merged = latest_by_batch(earlier.unionByName(changed), self.keys).where(~F.col(DELETED))
            write_batch(merged, f"{self.root}/base", batch_id)
