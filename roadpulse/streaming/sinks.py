"""Idempotent micro-batch sinks and helpers to run a stream over what is available."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/b{batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing any earlier attempt.

    ``foreachBatch`` is at-least-once: a batch retried after a failure gets
    the same id, so overwriting its folder makes the write idempotent.
    """
    df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every batch written under ``root`` (with its batch_id), or an empty frame."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        return spark.read.schema(full).parquet(f"{root}/b*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # No batch folder yet: the stream has not written anything.
        return spark.createDataFrame([], full)


def finish_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Marks a micro-batch as finished, after all its outputs are written."""
    write_batch(spark.range(1).select(), root, batch_id)


def finished_batches(spark: SparkSession, data: str, marks: str, schema: T.StructType) -> DataFrame:
    """The batches under ``data`` up to the last one marked under ``marks``.

    A micro-batch starts only after the one before has finished, so at most the
    newest is incomplete; of several outputs, readers see that batch in all or none.
    """
    last = read_batches(spark, marks, T.StructType()).agg(F.max(BATCH_COLUMN)).first()[0]
    return read_batches(spark, data, schema).where(F.col(BATCH_COLUMN) <= F.lit(-1 if last is None else last))


def latest_by_batch(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Per key, the row written by the latest batch (for update-mode outputs)."""
    keys = [key] if isinstance(key, str) else key
    rest = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(BATCH_COLUMN)).alias("_w"))
    return best.select(*keys, *[F.col("_w")[c].alias(c) for c in rest])


def snapshot(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` once to a new folder under ``root`` and read it back.

    A stream-static join re-reads its static side at every micro-batch; a
    snapshot fixes the table as it was when the stream started, and unlike a
    cache it survives the loss of an executor.
    """
    folder = f"{root}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def run_available(writer_factory: Callable[[], StreamingQuery]) -> None:
    """Start a query built with ``trigger(availableNow=True)`` and wait for it.

    Raises the query's own error if it failed.
    """
    query = writer_factory()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
