"""Stored tables replayed as streams in arrival order.

Spark's file streams take files by modification time, which says nothing about
the rows in them. Where a result depends on the order of arrival, a manifest
orders the micro-batches instead: it cuts the table into ranges of successive
``seq`` values, each the whole of some files. The stream carries only a token per
range; the rows are read when a micro-batch asks for its range.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources.tables import MAX_BYTES_PER_TRIGGER, SCHEMAS, table_path

# Size of the files written where a table's own files hold no successive rows.
SORTED_FILE_BYTES = 128 << 20
# Each file with the range that it belongs to; none if a sorted copy took its place.
MANIFEST = "file string, range long"


@dataclass(frozen=True)
class Feed:
    """Rows that arrive in micro-batches.

    ``stream`` is what Spark streams; ``rows(batch, number)`` gives the rows of
    the ``number``-th micro-batch (from 0) that has any.
    """

    stream: DataFrame
    rows: Callable[[DataFrame, int], DataFrame] = lambda batch, number: batch


def as_feed(source: DataFrame | Feed) -> Feed:
    """A live stream is its own feed."""
    return source if isinstance(source, Feed) else Feed(source)


class StoredFile(NamedTuple):
    first: int
    last: int
    file: str
    bytes: int


def stored_files(table: DataFrame) -> list[StoredFile]:
    """The files of a table by their first and last ``seq``; reads that column only."""
    found = (table.select("seq", "_metadata.file_path", "_metadata.file_size").groupBy("file_path")
             .agg(F.min("seq"), F.max("seq"), F.first("file_size")).collect())
    return sorted(StoredFile(first, last, file, size) for file, first, last, size in found)


def overlapping(files: list[StoredFile]) -> bool:
    return any(after.first <= before.last for before, after in zip(files, files[1:]))


def ranges(files: Iterable[StoredFile], max_files: int | None, max_bytes: int) -> list[list[str]]:
    """Successive files in groups of up to ``max_files``, or else of up to ``max_bytes``."""
    groups, size = [], 0
    for f in files:
        full = len(groups[-1]) >= max_files if groups and max_files else size + f.bytes > max_bytes
        if full or not groups:
            groups.append([])
            size = 0
        groups[-1].append(f.file)
        size += f.bytes
    return groups


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST)


def replay(spark: SparkSession, tables_dir: str, name: str, folder: str, max_files: int | None = None,
           max_bytes: int = MAX_BYTES_PER_TRIGGER) -> Feed:
    """A stored table as a feed in ``seq`` order, however its rows lie in its files.

    A micro-batch takes successive files of up to ``max_bytes`` in all, at least one, or up
    to ``max_files`` files if that is given. Files that overlap in ``seq``
    are first written again to ``folder``, sorted. The manifest stays in
    ``folder``: a job that is started again with the same folder and checkpoint goes on
    where it stopped, and files added since follow as later arrivals. Like
    Spark's own list of a table's files, the manifest is held on the driver.
    """
    schema = SCHEMAS[name]
    known, by_range = set(), defaultdict(list)
    for file, number in _manifest(spark, folder).collect():
        known.add(file)
        by_range[number].append(file)
    by_range.pop(None, None)
    files = [f for f in stored_files(spark.read.schema(schema).parquet(table_path(tables_dir, name))) if f.file not in known]
    if files:
        start, listed = len(by_range), []
        if overlapping(files):
            parts = max(len(files), sum(f.bytes for f in files) // SORTED_FILE_BYTES)
            copy = f"{folder}/sorted/r{start}"
            (spark.read.schema(schema).parquet(*(f.file for f in files)).repartitionByRange(parts, "seq")
             .write.mode("overwrite").parquet(copy))
            listed = [(f.file, None) for f in files]
            files = stored_files(spark.read.schema(schema).parquet(copy))
        groups = ranges(files, max_files, max_bytes)
        by_range |= dict(enumerate(groups, start))
        # One file per token, so that each micro-batch takes one; which of them it takes doesn't matter.
        spark.range(start, start + len(groups), 1, len(groups)).write.mode("append").parquet(f"{folder}/tokens")
        listed += [(file, number) for number, group in enumerate(groups, start) for file in group]
        spark.createDataFrame(listed, MANIFEST).coalesce(1).write.mode("append").parquet(f"{folder}/manifest")
    tokens = spark.readStream.schema("id long").option("maxFilesPerTrigger", "1").parquet(f"{folder}/tokens")

    def rows(batch: DataFrame, number: int) -> DataFrame:
        files = by_range.get(number)
        return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)

    return Feed(tokens, rows)
