"""Language-model scores by masked pseudo-likelihood.

A small network predicts every token of a text from the two tokens on either
side. A document's score is the sum of the log-probabilities of its tokens.

Tokens are words, single punctuation marks and single Chinese, Japanese or
Korean characters. The corpus's most frequent tokens are told apart; the others
share SHARED tokens by their last bytes. So the network's size is fixed, while the
token counts and windows it learns from are those of all texts.

In each of ROUNDS rounds, the partitions of a share of the texts train copies of the
network, as many as the corpus has work for, and Spark averages them; each text
belongs to one round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.llm.common import annotate, map_batches, quoted, saved, ship, slices
from roadpulse.llm.words import BASE, PUNCTUATION, WHITE_SPACE, mix, utf8

SIDE = 2
SHIFTS = [i for i in range(-SIDE, SIDE + 1) if i]
# Tokens are predicted in two steps: their group of GROUP, then the token within it.
GROUP = 64
TOKENS, SHARED = GROUP * GROUP, 8 * GROUP
FREQUENT = TOKENS - SHARED - 1
BOUNDARY = TOKENS - 1  # stands before and after each text
HIDDEN = 16
ROUNDS, BATCH = 3, 16_384
# A copy trains for at least so many steps a round. Small partitions share one copy, so
# only the texts of a small corpus are passed over more than once.
LEAST_STEPS = 40
# Copies are averaged in pieces of so many weights, and at most so many copies at a time at first.
PIECE, COPIES = 1 << 14, 256


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every token, its last three bytes as a number, and the tokens per text."""
    raw, offsets = utf8(texts)
    data = np.full(len(raw) + len(texts) + 3, 32, np.uint8)  # a blank before every text
    data[np.arange(len(raw)) + np.repeat(np.arange(1, len(texts) + 1), np.diff(offsets))] = raw
    inside, mark = ~WHITE_SPACE[data], PUNCTUATION[data]
    alone = (data >= 0xE3) & (data <= 0xED)  # first of the three bytes of such a character
    start = np.zeros(len(data), bool)
    start[1:] = ~inside[:-1] | mark[1:] | mark[:-1] | alone[1:]
    start[3:] |= alone[:-3] & (data[3:] & 0xC0 != 0x80)
    start &= inside
    begins = np.flatnonzero(start)
    n = np.bincount(np.searchsorted(offsets[:-1] + np.arange(len(texts)), begins, side="right") - 1, minlength=len(texts))
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), n
    letters, first = data[inside].astype(np.uint64) + np.uint64(1), np.flatnonzero(start[inside])
    size = np.diff(first, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(first, size)
    hashes = mix(np.add.reduceat(letters * np.cumprod(np.full(int(size.max()), BASE))[place], first))
    last = first + size - 1
    ending = letters[last]
    for back in (1, 2):
        ending = ending << np.uint64(9) | np.where(size > back, letters[last - back], np.uint64(0))
    return hashes, ending, n


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the frequent tokens in order, and the number of each by falling count."""

    hashes: np.ndarray
    numbers: np.ndarray

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token the numbers of its neighbours and its own; and the tokens per text."""
        hashes, ending, n = tokens(texts)
        own = FREQUENT + (mix(ending) % np.uint64(SHARED)).astype(np.int64)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            own = np.where(self.hashes[at] == hashes, self.numbers[at], own)
        line = np.full(len(own) + SIDE * (len(texts) + 1), BOUNDARY)
        at = np.arange(len(own)) + SIDE * np.repeat(np.arange(1, len(texts) + 1), n)
        line[at] = own
        return np.stack([line[at + shift] for shift in SHIFTS], 1), own, n


def scores(hidden: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Of GROUP choices, 0 for the best, one column per column of ``hidden``. Work on
    such arrays is in place, because fresh memory costs more than the arithmetic."""
    x = weights @ hidden
    x += bias[:, None]
    x -= x.max(0)
    return x


def log_of(chosen: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The log-probability of the chosen row in each column of ``x``, which is used up."""
    own = x[chosen, np.arange(len(chosen))]
    return own - np.log(np.exp(x, out=x).sum(0))


def errors(chosen: np.ndarray, x: np.ndarray) -> np.ndarray:
    """``x`` turned into probabilities, less 1 for the chosen row in each column."""
    np.exp(x, out=x)
    x /= x.sum(0)
    x[chosen, np.arange(len(chosen))] -= 1
    return x


class Network:
    """Neighbours, each with a table for its place, add up to a hidden layer that
    gives the probabilities of the token's group and of the token within it."""

    SHAPES = [(len(SHIFTS), TOKENS, HIDDEN), (GROUP, HIDDEN), (GROUP,), (GROUP, GROUP, HIDDEN), (GROUP, GROUP)]

    def __init__(self, flat: np.ndarray):
        ends = np.cumsum([int(np.prod(shape)) for shape in self.SHAPES])[:-1]
        self.flat = flat
        self.places, self.groups, self.group_bias, self.within, self.bias = self.views(flat, ends)

    @classmethod
    def views(cls, flat: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        return [part.reshape(shape) for part, shape in zip(np.split(flat, ends), cls.SHAPES)]

    @classmethod
    def start(cls, counts: np.ndarray) -> Network:
        """Small random weights, and biases that give each token its share of ``counts``."""
        network = cls(np.random.default_rng(0).normal(0, 0.1, sum(int(np.prod(s)) for s in cls.SHAPES)).astype(np.float32))
        shares = (counts + 0.5).reshape(GROUP, GROUP)
        network.group_bias[:] = np.log(shares.sum(1) / shares.sum())
        network.bias[:] = np.log(shares / shares.sum(1, keepdims=True))
        return network

    def hidden(self, context: np.ndarray) -> np.ndarray:
        total = self.places[0].take(context[:, 0], 0)
        for i in range(1, len(SHIFTS)):
            total += self.places[i].take(context[:, i], 0)
        return np.tanh(np.ascontiguousarray(total.T))

    @staticmethod
    def by_group(group: np.ndarray) -> Iterator[tuple[int, slice]]:
        """The places of each group that occurs in ``group``, which is in order."""
        ends = np.searchsorted(group, np.arange(GROUP + 1))
        return ((g, slice(ends[g], ends[g + 1])) for g in np.flatnonzero(np.diff(ends)))

    def log_probability(self, context: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Of each token, given its neighbours."""
        out = np.empty(len(own))
        for i in range(0, len(own), BATCH):
            order = i + np.argsort(own[i:i + BATCH], kind="stable")
            group, place = np.divmod(own[order], GROUP)
            hidden = self.hidden(context[order])
            logs = log_of(group, scores(hidden, self.groups, self.group_bias))
            for g, at in self.by_group(group):
                logs[at] += log_of(place[at], scores(hidden[:, at], self.within[g], self.bias[g]))
            out[order] = logs
        return out

    def gradient(self, context: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Of the mean negative log-probability, for all weights."""
        order = np.argsort(own, kind="stable")
        context, (group, place) = context[order], np.divmod(own[order], GROUP)
        made = Network(np.zeros_like(self.flat))
        hidden = self.hidden(context)
        error = errors(group, scores(hidden, self.groups, self.group_bias))
        made.groups[:], made.group_bias[:] = error @ hidden.T, error.sum(1)
        back = self.groups.T @ error
        for g, at in self.by_group(group):
            error = errors(place[at], scores(hidden[:, at], self.within[g], self.bias[g]))
            made.within[g], made.bias[g] = error @ hidden[:, at].T, error.sum(1)
            back[:, at] += self.within[g].T @ error
        back = (back * (1 - hidden ** 2)).astype(np.float64)
        for table, at in zip(made.places, np.ascontiguousarray(context.T)):
            for unit, slope in enumerate(back):
                table[:, unit] = np.bincount(at, slope, TOKENS)
        return made.flat / np.float32(len(own))


class Trainer:
    """Adam over batches of windows in seeded orders."""

    def __init__(self, network: Network, rate: float):
        self.network, self.rate, self.steps = network, rate, 0
        self.mean, self.square = np.zeros_like(network.flat), np.zeros_like(network.flat)

    def train(self, context: np.ndarray, own: np.ndarray) -> None:
        order = np.random.default_rng(self.steps).permutation(len(own))
        for i in range(0, len(own), BATCH):
            rows = order[i:i + BATCH]
            slope = self.network.gradient(context[rows], own[rows])
            self.steps += 1
            self.mean += 0.1 * (slope - self.mean)
            self.square += 0.01 * (slope * slope - self.square)
            scale = self.rate / (1 - 0.9 ** self.steps)
            self.network.flat -= scale * self.mean / (np.sqrt(self.square / (1 - 0.99 ** self.steps)) + 1e-6)


@dataclass(frozen=True)
class Model:
    vocabulary: Vocabulary
    network: Network


def count_tokens(texts: DataFrame) -> DataFrame:
    """Every distinct token of the column ``text`` with its ending and count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, ending, _ = tokens(part.column("text"))
                distinct, first, n = np.unique(hashes, return_index=True, return_counts=True)
                shared = (mix(ending[first]) % np.uint64(SHARED)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(shared), pa.array(n)],
                                                 names=["token", "shared", "n"])

    counted = map_batches(texts, count, "token long, shared long, n long")
    return saved(counted.groupBy("token", "shared").agg(F.sum("n").alias("n")), "token-counts")


def start(texts: DataFrame) -> tuple[Model, int]:
    """The vocabulary of a corpus with a network that knows only how frequent each token is; and the number of all tokens."""
    counted = count_tokens(texts)
    top = counted.orderBy(F.desc("n"), "token").limit(FREQUENT).collect()
    counts = np.zeros(TOKENS)
    counts[:len(top)] = [r.n for r in top]
    for r in counted.groupBy("shared").agg(F.sum("n").alias("n")).collect():
        counts[FREQUENT + r.shared] = r.n
    for r in top:
        counts[FREQUENT + r.shared] -= r.n
    hashes = np.array([r.token for r in top], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Model(Vocabulary(hashes[order], order), Network.start(counts)), int(counts.sum())


def average(copies: DataFrame) -> np.ndarray | None:
    """The mean of the copies' weights, each counted by its windows; None without copies."""
    def merge(table: pa.Table) -> pa.Table:
        n = table.column("n").to_numpy()
        total = sum(k * np.frombuffer(w.as_py(), np.float32).astype(np.float64) for k, w in zip(n, table.column("weights")))
        mean = (total / n.sum()).astype(np.float32).tobytes()
        return pa.table({"piece": table.column("piece")[:1], "copy": pa.array([0], pa.int32()), "n": pa.array([n.sum()]),
                         "weights": pa.array([mean], pa.binary())})

    some = copies.withColumn("copy", F.expr(f"copy div {COPIES}").cast("int"))
    merged = some.groupBy("piece", "copy").applyInArrow(merge, copies.schema)
    rows = merged.groupBy("piece").applyInArrow(merge, copies.schema).collect()
    return np.concatenate([np.frombuffer(r.weights, np.float32) for r in sorted(rows, key=lambda r: r.piece)]) if rows else None


def learn(docs: DataFrame, text: str = "text") -> Model:
    """Learns from all windows of all texts.

    The driver gets the frequent tokens and, in each of ROUNDS rounds, one network
    of fixed size. An empty corpus leaves the network as it starts.
    """
    texts = docs.select(F.col(quoted(text)).alias("text"))
    ship(docs.sparkSession)
    model, total = start(texts)
    copies = 1 + total // (ROUNDS * LEAST_STEPS * BATCH)
    for turn in range(ROUNDS):
        vocabulary, weights = model.vocabulary, model.network.flat

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer = Trainer(Network(weights.copy()), 0.01 / (1 + turn))
            seen, few = 0, None
            for batch in batches:
                for part in slices(batch, "text"):
                    context, own, _ = vocabulary.windows(part.column("text"))
                    trainer.train(context, own)
                    seen += len(own)
                    few = (context, own) if len(own) and few is None else few
            while few and trainer.steps < LEAST_STEPS:
                trainer.train(*few)
            if seen:
                pieces = [trainer.network.flat[i:i + PIECE].tobytes() for i in range(0, len(weights), PIECE)]
                copy = TaskContext.get().partitionId()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(pieces)), pa.int32()), pa.array([copy] * len(pieces), pa.int32()),
                     pa.array([seen] * len(pieces), pa.int64()), pa.array(pieces, pa.binary())],
                    names=["piece", "copy", "n", "weights"])

        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).coalesce(copies)
        mean = average(map_batches(share, train, "piece int, copy int, n long, weights binary"))
        if mean is not None:
            model = Model(vocabulary, Network(mean))
    return model


def score(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``n_scored`` (tokens), ``log_likelihood`` (their summed conditional
    log-probabilities) and ``mean_log_likelihood``. A null or blank text has 0
    tokens, sum 0 and a null mean. Rows are independent; no shuffle."""
    def make():
        def compute(texts):
            context, own, n = model.vocabulary.windows(texts)
            total = np.concatenate([[0.0], np.cumsum(model.network.log_probability(context, own))])
            ends = np.cumsum(n)
            sums = total[ends] - total[ends - n]
            return pa.array(n), pa.array(sums), [s / k if k else None for s, k in zip(sums.tolist(), n.tolist())]
        return compute

    return annotate(docs, make, [text], [T.StructField("n_scored", T.LongType()),
                                         T.StructField("log_likelihood", T.DoubleType()),
                                         T.StructField("mean_log_likelihood", T.DoubleType())], keep)
