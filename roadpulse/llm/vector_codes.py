"""Compression of vectors to short codes, exactly and without floating point.

A vector's components become integers, and the vector is cut into equal parts.
Each part position has a codebook of entries; a part's code is the number of the
nearest entry. Codebooks are learned by rounds of assigning all parts and
replacing each entry by the mean of its parts, rounded down.

Distances are compared after an integer Walsh-Hadamard transform of parts and
entries, padded with zeros to a power of two, n. It scales squared distances by
exactly n and moves most of a part's weight to its slowly changing components.
Squared differences are added up in the order of sequency (number of sign changes),
and an entry is dropped as soon as its sum exceeds the full distance of a good
candidate. No entry that could be nearest is dropped.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.llm.common import map_batches, quoted, saved, small

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
ROWS = 4_096


def padded(size: int) -> int:
    """The least power of two that is at least ``size``."""
    return 1 << (size - 1).bit_length()


def largest_component(size: int, parts: int) -> int:
    """Components are held to this size, so that no sum of squares leaves 64 bits."""
    return 1 << ((62 - (parts - 1).bit_length()) // 2 - (padded(size) - 1).bit_length() - 1)


def hadamard(x: np.ndarray) -> np.ndarray:
    """The transform of the last axis, in natural order."""
    shape, half = x.shape, 1
    while half < shape[-1]:
        pairs = x.reshape(*shape[:-1], -1, 2, half)
        x = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2)
        half *= 2
    return x.reshape(shape)


@functools.cache
def sequency(size: int) -> np.ndarray:
    """Positions of the transform's components by their number of sign changes."""
    return np.argsort((np.diff(hadamard(np.eye(size, dtype=np.int64)), axis=0) != 0).sum(0), kind="stable")


def transformed(x: np.ndarray) -> np.ndarray:
    """Pads the last axis with zeros and transforms it, in sequency order."""
    size = padded(x.shape[-1])
    full = np.zeros((*x.shape[:-1], size), np.int64)
    full[..., :x.shape[-1]] = x
    return hadamard(full)[..., sequency(size)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the nearest entry, the first of equals, and the squared distance."""
    x, e = transformed(parts), transformed(entries)
    total = (x[:, None, 0] - e[None, :, 0]) ** 2
    bound = ((x - e[total.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(total <= bound[:, None])
    total = total[row, entry]
    for k in range(1, x.shape[1]):
        total += (x[row, k] - e[entry, k]) ** 2
        stays = total <= bound[row]
        row, entry, total = row[stays], entry[stays], total[stays]
    starts = np.searchsorted(row, np.arange(len(x)))
    least = np.minimum.reduceat(total, starts)
    hits = np.flatnonzero(total == least[row])
    return entry[hits[np.searchsorted(row[hits], np.arange(len(x)))]], least // x.shape[1]


def integer_parts(vectors: pa.Array, size: int, parts: int) -> np.ndarray:
    """Vectors as integers, one row of ``parts`` by ``size`` each; short ones are continued with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    limit = largest_component(size, parts)
    flat = np.clip(np.floor(pc.list_flatten(vectors).to_numpy(zero_copy_only=False) * SCALE), -limit, limit)
    out = np.zeros((len(vectors), parts * size), np.int64)
    out[np.arange(parts * size) < lengths[:, None]] = flat.astype(np.int64)
    return out.reshape(len(vectors), parts, size)


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds finite numbers only."""
    finite = F.forall(F.col(quoted(vector)).cast("array<double>"), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(finite)


def learn_codebooks(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array of parts, entries and components.

    They start as the parts of the ``entries`` vectors with the least ids
    (fewer if there are fewer; rows without an id come last). Vectors that :func:`usable` drops
    teach nothing. Parts have the length that the longest vector needs. A round
    sends only sums per entry and component through Spark, whatever the number of
    vectors; the driver holds one codebook.
    """
    rows = usable(vectors, vector).select(F.col(quoted(vec_id)).alias("id"), F.col(quoted(vector)).cast("array<double>").alias("v"))
    size = max(1, -(-(rows.agg(F.max(F.size("v"))).first()[0] or 0) // parts))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).select("v").toArrow()
    books = integer_parts(first.column("v").combine_chunks(), size, parts).transpose(1, 0, 2)
    for _ in range(rounds if first.num_rows else 0):
        sums = (map_batches(rows.select("v"), _summed(books), "part int, entry int, place int, sum long, n long")
                .groupBy("part", "entry", "place").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n")).toArrow())
        part, entry, place, total, n = (c.to_numpy() for c in sums.columns)
        books = books.copy()
        books[part, entry, place] = total // n
    return books


def _summed(books: np.ndarray):
    """Adds up each entry's parts over a task."""
    parts, entries, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, size), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                x = integer_parts(batch.column(0).slice(start, ROWS), size, parts)
                for part in range(parts):
                    entry, _ = nearest(x[:, part], books[part])
                    counts[part] += np.bincount(entry, minlength=entries)
                    np.add.at(sums[part], entry, x[:, part])
        part, entry, place = np.nonzero(np.repeat(counts[:, :, None], size, 2))
        found = (part.astype(np.int32), entry.astype(np.int32), place.astype(np.int32), sums[part, entry, place],
                 counts[part, entry])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["part", "entry", "place", "sum", "n"])

    return run


def encode(vectors: DataFrame, books: np.ndarray, vector: str = "embedding", keep: Sequence[str] = ("vec_id",)) -> DataFrame:
    """The ``keep`` columns of every usable vector with its ``code``, two hex digits a part,
    and ``error``, the squared distance between the vector and what the code stands for."""
    parts, _, size = books.shape
    rows = usable(vectors, vector).select(*(F.col(quoted(c)).alias(f"k{i}") for i, c in enumerate(keep)),
                                          F.col(quoted(vector)).cast("array<double>").alias("v"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                x = integer_parts(batch.column("v"), size, parts)
                entry, error = zip(*(nearest(x[:, part], books[part]) for part in range(parts)))
                codes = [row.tobytes().hex() for row in np.stack(entry, 1).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(codes, pa.string()), pa.array(sum(error))],
                                                 names=schema.names)

    return map_batches(rows, run, schema).toDF(*keep, "code", "error")


def compress(vectors: DataFrame) -> DataFrame:
    """Codes of all usable vectors with their errors, the error of all vectors of the same ``label``,
    and a digest of the codebooks' numbers, which tells whether two sets of codes belong together."""
    books = learn_codebooks(vectors)
    codes = saved(encode(vectors, books, keep=["vec_id", "label"]), "vector-codes")
    # Few labels may hold most vectors, so sums go to the vectors rather than vectors to their label.
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(2 ** 63 - 1)).cast("long")
    labels = small(saved(codes.groupBy(F.col("label").alias("of")).agg(total.alias("label_error")), "label-errors"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("of")), "left")
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
