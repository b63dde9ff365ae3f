"""What the text operators share: table access, Arrow batches, saved tables."""

from __future__ import annotations

import functools
import os
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.session import run_folder

# Texts handed to one call of a batch function: at most this many bytes (one longer text goes alone) and rows.
SLICE_BYTES = 2_000_000
SLICE_ROWS = 4_000
# Narrow tables of at most so many rows are sent to every executor.
BROADCAST_ROWS = 100_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def saved(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` to a new folder in the shared checkpoint folder and reads
    it back. It cuts the lineage with files that survive lost executors."""
    path = f"{run_folder(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(table: DataFrame) -> DataFrame:
    """Marks a saved table for broadcast if it has at most BROADCAST_ROWS rows.

    Spark judges a saved table by the size of its files, which many nearly
    empty ones inflate. A larger table is left to Spark's own choice."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


@functools.cache
def _ship(spark: SparkSession, application: str) -> None:
    package = Path(__file__).resolve().parent.parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{package.name}", "zip", package.parent,
                                  package.name)
    spark.sparkContext.addPyFile(archive)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` on workers that may lack this package: Spark sends it to
    them once per application, so worker processes keep their loaded models."""
    ship(df.sparkSession)
    return df.mapInArrow(run, schema)


def ship(spark: SparkSession) -> None:
    _ship(spark, spark.sparkContext.applicationId)


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that no slice holds much more than SLICE_BYTES of text."""
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(size, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = int(np.searchsorted(total, before + SLICE_BYTES, side="right"))
        end = min(max(end, start + 1), start + SLICE_ROWS, batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def annotate(df: DataFrame, make: Callable[[], Callable[..., Sequence]], inputs: Sequence[str],
             fields: Sequence[T.StructField], keep: Sequence[str] | None = None) -> DataFrame:
    """Adds columns computed from batches of rows.

    ``make()`` runs once per task and returns a function of the ``inputs``
    columns (Arrow arrays, the text column first) that returns one sequence
    per new field. ``keep`` names the columns passed through (default: all);
    one that shares its name with a new field is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    keep = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    sent = [F.col(quoted(c)).alias(f"k{i}") for i, c in enumerate(keep)]
    at = []
    for c in inputs:
        if c in keep:
            at.append(f"k{keep.index(c)}")
        else:
            at.append(f"i{len(sent)}")
            sent.append(F.col(quoted(c)).alias(at[-1]))
    schema = T.StructType([T.StructField(f"k{i}", df.schema[c].dataType) for i, c in enumerate(keep)]
                          + [T.StructField(f"n{i}", f.dataType) for i, f in enumerate(fields)])
    kinds = [ARROW[f.dataType.typeName()] if not isinstance(f.dataType, T.ArrayType)
             else pa.list_(ARROW[f.dataType.elementType.typeName()]) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, at[0]):
                made = compute(*(part.column(c) for c in at))
                arrays = [part.column(f"k{i}") for i in range(len(keep))]
                arrays += [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(made, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    out = map_batches(df.select(*sent), run, schema)
    return out.toDF(*keep, *[f.name for f in fields])


ARROW = {"string": pa.string(), "long": pa.int64(), "integer": pa.int32(), "double": pa.float64(),
         "boolean": pa.bool_(), "binary": pa.binary()}
