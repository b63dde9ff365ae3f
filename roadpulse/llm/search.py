"""Exact BM25 search over sharded inverted indexes.

Each shard holds some documents and the postings of their words. Queries are
whole texts, so much of the work lies in words that many documents share:
these form a table of words by documents, and one matrix product adds them up
for many queries at once. Postings add the other words. The product is rounded,
so it only tells which documents may be among the best; their scores are then
computed in full precision.

Scores use the document frequencies and average length of the whole corpus,
so the best of all shards' best are exactly the best of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.llm.common import map_batches, quoted, saved, slices
from roadpulse.llm.words import PUNCTUATION, hashed_words

K1, B = 1.2, 0.75
SHARD_BYTES = 12_000_000  # text per shard; one longer text is a shard of its own
COMMON_SHARE, COMMON_TERMS = 0.08, 512  # words in more than this share of a shard's documents; at most so many
QUERIES_AT_ONCE = 64
GROUP = 64  # documents of which only the best one counts in the first look at the scores
ROUGHNESS = 1e-4  # share of a score far above the rounding errors of the matrix product
# Queries are sent to the shards in blocks of about so many terms (12 bytes each), one block after another,
# so that the driver's memory doesn't grow with their number.
QUERY_TERMS = 1_000_000


def postings(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term, document, frequency) in order of term, from all words and their number per text."""
    doc = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    order = np.lexsort((doc, words))
    words, doc = words[order], doc[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    return words[first], doc[first], np.diff(np.append(first, len(words)))


SHARD = ("ids", "lengths", "terms", "starts", "docs", "counts")


def build_shards(docs: DataFrame) -> DataFrame:
    """One row per shard: its arrays as bytes. Input: id and text."""
    def index(ids: list[pa.Array], hashed: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, words, lengths = pa.concat_arrays(ids), *map(np.concatenate, zip(*hashed))
        terms, doc, counts = postings(words, lengths)
        terms, starts = np.unique(terms, return_index=True)
        arrays = (ids.to_numpy(), lengths.astype(np.int32), terms, starts.astype(np.int32), doc.astype(np.int32),
                  counts.astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], names=SHARD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashed, size = [], [], 0
        for part in (part for batch in batches for part in slices(batch, "text")):
            ids.append(part.column("id"))
            hashed.append(hashed_words(part.column("text"), PUNCTUATION))
            size += part.column("text").nbytes
            if size >= SHARD_BYTES:
                yield index(ids, hashed)
                ids, hashed, size = [], [], 0
        if ids:
            yield index(ids, hashed)

    return saved(map_batches(docs, run, ", ".join(f"{c} binary" for c in SHARD)), "search-shards")


class Shard:
    """An inverted index whose postings hold what each word adds to a document's score.

    ``terms`` are all words asked for, in ascending order, with their ``weights``.
    """

    def __init__(self, row: dict[str, pa.Buffer], average: float, terms: np.ndarray, weights: np.ndarray):
        kinds = (np.int64, np.int32, np.uint64, np.int32, np.int32, np.int32)
        self.ids, lengths, own, starts, docs, counts = (np.frombuffer(row[c], k) for c, k in zip(SHARD, kinds))
        starts = np.append(starts, len(docs)).astype(np.int64)
        at = np.searchsorted(own, terms)
        at[at == len(own)] = 0
        there = own[at] == terms if len(own) else np.zeros(len(terms), bool)
        self.starts, self.ends = np.zeros((2, len(terms)), np.int64)
        self.starts[there], self.ends[there] = starts[at[there]], starts[at[there] + 1]
        weight = np.zeros(len(own))
        weight[at[there]] = weights[there]
        # Document and gain side by side, so that one look-up fetches both.
        self.postings = np.empty((len(docs), 2))
        self.postings.view(np.int64)[:, 0] = docs
        gains = (K1 * (1 - B + B * lengths / average))[docs]
        gains += counts
        np.divide(counts, gains, out=gains)
        np.multiply(gains, np.repeat(weight * (K1 + 1), np.diff(starts)), out=self.postings[:, 1])
        size = self.ends - self.starts
        common = np.argsort(-size, kind="stable")[:COMMON_TERMS]
        common = common[size[common] > len(self.ids) * COMMON_SHARE]
        self.column = np.full(len(terms), -1)  # of the table of common words
        self.column[common] = np.arange(len(common))
        self.table = np.zeros((len(self.ids), len(common)))
        for i, t in enumerate(common):
            found = slice(self.starts[t], self.ends[t])
            self.table[docs[found], i] = self.postings[found, 1]

    def search(self, queries: list[tuple[int, np.ndarray]], k: int,
               before: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the k best documents for each query (its own id, which it doesn't find, and its
        words as positions in ``terms``), among this shard's and those found ``before``; ties by id."""
        rough, n = self.table.T.astype(np.float32, order="C"), len(self.ids)
        held, groups_at = set(self.ids.tolist()), np.arange(0, n, GROUP)
        for first in range(0, len(queries), QUERIES_AT_ONCE):
            some, known = (x[first:first + QUERIES_AT_ONCE] for x in (queries, before))
            asked = np.zeros((len(some), len(rough)), np.float32)
            for i, (_, words) in enumerate(some):
                columns = self.column[words]
                asked[i, columns[columns >= 0]] = 1
            for (own, words), (ids, scores), total in zip(some, known, asked @ rough):
                rare = words[(self.column[words] < 0) & (self.ends[words] > self.starts[words])]
                starts, sizes = self.starts[rare], self.ends[rare] - self.starts[rare]
                at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
                at += np.arange(len(at))
                found = self.postings.take(at, axis=0)
                docs, gains = found.view(np.int64)[:, 0], found[:, 1]
                total = total + np.bincount(docs, gains, n)
                if own in held:
                    total[self.ids == own] = 0
                # The k-th best of the groups' best documents is no better than the k-th best document.
                groups = np.maximum.reduceat(total, groups_at)
                least = np.partition(groups, -k)[-k] if len(groups) >= k else 0.0
                least = max(least, scores[-1]) if len(scores) == k else least
                near = np.flatnonzero(total >= least * (1 - ROUGHNESS) if least > 0 else total)
                # Gains are added in order of word, so that equal texts get equal scores in every shard.
                is_near = np.zeros(n, bool)
                is_near[near] = True
                kept, often = np.flatnonzero(is_near[docs]), words[self.column[words] >= 0]
                word = np.append(rare[np.searchsorted(np.cumsum(sizes), kept, side="right")], np.tile(often, len(near)))
                order = np.argsort(word, kind="stable")
                doc = np.append(docs[kept], np.repeat(near, len(often)))[order]
                gain = np.append(gains[kept], self.table[np.ix_(near, self.column[often])])[order]
                scores = np.append(scores, np.bincount(doc, gain, n)[near])
                ids = np.append(ids, self.ids[near])
                best = np.lexsort((ids, -scores))[:k]
                yield ids[best], scores[best]


def search(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents for each query by BM25: query_id, rank, doc_id, score.

    ``queries`` has the same two columns; a query is a whole text, each
    distinct word once, and doesn't find the row with its own id. Ties go to
    the lower id. Fewer rows come back if fewer documents share a word.
    Queries or documents that are null or without words find nothing and are
    not found; rows with a null id are ignored, and repeated rows are found
    once each.
    """
    def picked(df):
        return df.select(F.col(quoted(doc_id)).cast("long").alias("id"), F.col(quoted(text)).alias("text")).where(
            "id IS NOT NULL AND text IS NOT NULL")

    def terms_of(batches):
        for part in (part for batch in batches for part in slices(batch, "text")):
            terms, doc, _ = postings(*hashed_words(part.column("text"), PUNCTUATION))
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(doc)), pa.array(terms.view(np.int64))],
                                             names=["id", "term"])

    def shard_terms(batches):
        for batch in batches:
            for row in batch.to_pylist():
                starts = np.append(np.frombuffer(row["starts"], np.int32), len(row["docs"]) // 4)
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["terms"], np.int64)),
                                                  pa.array(np.diff(starts).astype(np.int64))], names=["term", "df"])

    shards = build_shards(picked(docs))
    totals = picked(docs).agg(F.count("*")).first()[0]
    lengths = map_batches(shards.select("lengths"), shard_length, "words long").agg(F.sum("words")).first()[0]
    frequency = map_batches(shards.select("terms", "starts", "docs"), shard_terms, "term long, df long").groupBy("term").agg(
        F.sum("df").alias("df"))
    asked = (map_batches(picked(queries), terms_of, "id long, term long").distinct().join(frequency, "term")
             .where("df > 1")  # a term of one document finds only the query itself
             .select("id", "term", F.log1p((totals - F.col("df") + 0.5) / (F.col("df") + 0.5)).cast("float").alias("weight")))
    asked = saved(asked, "search-queries")
    blocks = max(1, -(-asked.count() // QUERY_TERMS))
    average = max(1.0, (lengths or 0) / max(1, totals))
    # A task keeps the best of all its shards, so the rows found grow with the queries only.
    dealt, found = shards.coalesce(docs.sparkSession.sparkContext.defaultParallelism), None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        with one_row_a_batch(docs.sparkSession):
            part = saved(map_batches(dealt, searcher(own, average, k), "query_id long, doc_id long, score double"),
                         "search-found")
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("query_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def shard_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [int(np.frombuffer(x, np.int32).sum(dtype=np.int64)) for x in batch.column("lengths").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.int64())], names=["words"])


@contextmanager
def one_row_a_batch(spark: SparkSession) -> Iterator[None]:
    """Has Spark send rows to Python one by one: each is a whole shard."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def searcher(asked: pa.Table, average: float, k: int):
    """Answers a block of queries from all shards of a task together."""
    ids, terms, weights = (asked.column(c).to_numpy() for c in ("id", "term", "weight"))
    terms, first, words = np.unique(terms.view(np.uint64), return_index=True, return_inverse=True)
    order, weights = np.lexsort((words, ids)), weights[first]
    ids, starts = np.unique(ids[order], return_index=True)
    queries = list(zip(ids.tolist(), np.split(words[order], starts[1:])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard({c: batch.column(c)[i].as_buffer() for c in SHARD}, average, terms, weights)
                best = list(shard.search(queries, k, best))
                del shard
        if any(len(d) for d, _ in best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, [len(d) for d, _ in best])), pa.array(np.concatenate([d for d, _ in best])),
                 pa.array(np.concatenate([s for _, s in best]))], names=["query_id", "doc_id", "score"])
    return run
