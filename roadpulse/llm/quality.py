"""A quality classifier for graded ratings: ordinal cumulative-link regression.

Every word, and every word beginning, has a weight; their sum over a text places
the text on one scale. Ordered thresholds on it separate the grades, so all
grades share the weights. The model gives the expected grade and the probability of reaching a
chosen grade. Texts are selected from a probability that holds back a stated
share of worse ones, measured on rated documents that the model didn't see.
"""

from __future__ import annotations

from collections.abc import Iterable
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.llm.common import annotate, quoted

# At most so many rated documents train the model, chosen by a hash of their id.
MAX_RATED = 20_000
# Words in fewer training documents have no weight.
LEAST_DOCUMENTS = 5
STEMS = 4, 5
BLOCK = 1_000
# Share of the documents below the chosen grade that selection must hold back when
# judged by models of the other parts; the final model, which has seen more, holds back more.
CAUGHT = 0.77
# Parts of the rated documents, each judged by a model of the others.
FOLDS = 3


def features(text: str | None) -> set[int]:
    """Hashes of the distinct words in lower case, without marks around them,
    and of their first 4 and 5 letters, which inflected forms share."""
    words = {w.strip(".,;:!?\"'()") for w in (text or "").lower().split()}
    return {crc32(w.encode()) for w in words} | {crc32(b"^" + w.encode()) for w in {w[:n] for w in words for n in STEMS}}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GroupSums:
    """Sums of looked-up values per group, e.g. of the weights of a text's words.

    ``lookup`` holds the groups one after another, ``sizes`` how long each is. They
    are summed in blocks, so that no step holds a value for every word of all texts."""

    def __init__(self, sizes: np.ndarray, lookup: np.ndarray):
        self.n_groups, self.lookup = len(sizes), lookup
        self.ends = np.cumsum(sizes)
        self.filled = np.flatnonzero(np.diff(self.ends, prepend=0))

    def __call__(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.n_groups)
        for first in range(0, len(self.filled), BLOCK):
            own = self.filled[first:first + BLOCK]
            ends = self.ends[own]
            start = self.ends[own[0] - 1] if own[0] else 0
            sums[own] = np.add.reduceat(values[self.lookup[start:ends[-1]]], np.append(0, ends[:-1] - start))
        return sums


def cross_sums(word: np.ndarray, text: np.ndarray, n_words: int, n_texts: int) -> tuple[GroupSums, GroupSums]:
    """Sums over the words of each text, and over the texts of each word, from
    pairs in order of text."""
    pairs = word.astype(np.uint64) << np.uint64(32) | text.astype(np.uint64)
    pairs.sort()
    by_text = GroupSums(np.bincount(text, minlength=n_texts), word)
    return by_text, GroupSums(np.bincount(word, minlength=n_words), pairs.astype(np.uint32).view(np.int32))


class OrdinalModel:
    """P(grade <= k) = sigmoid(thresholds[k] - sum of weights).

    ``least`` is the probability of reaching ``select_grade`` from which a text is selected."""

    def __init__(self, weights: dict[int, float], thresholds: np.ndarray, select_grade: int = 1, least: float = 0.5):
        self.weights, self.thresholds, self.select_grade, self.least = weights, thresholds, select_grade, least

    @classmethod
    def fit(cls, texts: list[np.ndarray], grades: np.ndarray, rounds: int = 400, rate: float = 0.05,
            penalty: float = 1.5e-3) -> OrdinalModel:
        """``texts``: feature hashes of each text; ``grades``: 0, 1, 2 and so on.

        ``penalty`` on the absolute weights leaves words without a clear effect out."""
        n_grades, n = max(int(grades.max()) + 1, 2), len(texts)
        words, counts = np.unique(np.concatenate(texts), return_counts=True)
        words = words[counts >= LEAST_DOCUMENTS]
        parts = []
        for first in range(0, n, BLOCK):
            own = texts[first:first + BLOCK]
            flat, text = np.concatenate(own), np.repeat(np.arange(first, first + len(own), dtype=np.int32), [len(t) for t in own])
            word = np.minimum(np.searchsorted(words, flat), max(len(words) - 1, 0)).astype(np.int32)
            known = words[word] == flat if len(words) else np.zeros(len(flat), bool)
            parts.append((word[known], text[known]))
        word, text = map(np.concatenate, zip(*parts))
        del parts
        by_text, by_word = cross_sums(word, text, len(words), n)
        below = np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] / n
        values = np.concatenate([np.zeros(len(words)), np.log((below + 1e-3) / (1 - below + 1e-3))])
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, rounds + 1):  # Adam on the log-likelihood
            weights, thresholds = values[:len(words)], np.sort(values[len(words):])
            reach = np.concatenate([np.zeros((n, 1)), sigmoid(thresholds - by_text(weights)[:, None]), np.ones((n, 1))], 1)
            slope = reach * (1 - reach)
            own = np.maximum(reach[np.arange(n), grades + 1] - reach[np.arange(n), grades], 1e-9)
            high, low = slope[np.arange(n), grades + 1] / own, slope[np.arange(n), grades] / own
            by_threshold = np.bincount(grades, -high, n_grades)[:-1] + np.bincount(grades, low, n_grades)[1:]
            gradient = np.concatenate([by_word(high - low), by_threshold]) / n
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
            values = values - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-3)
            own = values[:len(words)]
            if step <= rounds // 2:  # choose the words, then fit the chosen ones freely
                shrink = rate * penalty / (np.sqrt(square[:len(words)] / (1 - 0.99 ** step)) + 1e-3)
                own[:] = np.sign(own) * np.maximum(np.abs(own) - shrink, 0)
            if step == rounds // 2:
                chosen = own != 0
                stay = np.append(chosen, np.ones(n_grades - 1, bool))
                words, values, mean, square = words[chosen], values[stay], mean[stay], square[stay]
                left = chosen[word]
                word, text = (np.cumsum(chosen) - 1)[word[left]].astype(np.int32), text[left]
                by_text, by_word = cross_sums(word, text, len(words), n)
        return cls(dict(zip(words.tolist(), values[:len(words)].tolist())), np.sort(values[len(words):]))

    def reach(self, words: Iterable[int]) -> np.ndarray:
        """The probability of each grade above 0 or a better one, for a text's feature hashes."""
        get = self.weights.get
        return sigmoid(sum(get(w, 0.0) for w in words) - self.thresholds)

    def tail(self, reach: np.ndarray) -> float:
        """The probability of ``select_grade`` or better; 0 for a grade that no rating has."""
        return float(reach[self.select_grade - 1]) if self.select_grade <= len(reach) else 0.0


def least_probability(texts: list[np.ndarray], grades: np.ndarray, select_grade: int, caught: float) -> float:
    """The probability, 0.5 or more, under which at least a share of ``caught``
    of the texts below ``select_grade`` lie when a model judges texts that it
    wasn't fitted on. 0.5 if there are too few texts to tell."""
    fold, worse = np.arange(len(texts)) % FOLDS, np.flatnonzero(grades < select_grade)
    if len(texts) < 2 * FOLDS or not len(worse):
        return 0.5
    found = []
    for k in range(FOLDS):
        own = np.flatnonzero(fold != k)
        model = OrdinalModel.fit([texts[i] for i in own], grades[own])
        model.select_grade = select_grade
        found += [model.tail(model.reach(texts[i].tolist())) for i in worse[fold[worse] == k]]
    return max(0.5, float(np.nextafter(np.quantile(found, caught, method="higher"), 2)))


def learn(docs: DataFrame, ratings: DataFrame, doc_id: str = "doc_id", text: str = "text", grade: str = "grade",
          max_rated: int = MAX_RATED, select_grade: int = 1, caught: float = CAUGHT) -> OrdinalModel | None:
    """Fits the model on at most ``max_rated`` rated documents; None if there are none.

    It selects documents of ``select_grade`` or better and holds back a share
    of ``caught`` of the others.

    The chosen ratings, a table of that bounded size, are broadcast to the
    documents, and only their word hashes come to the driver.
    """
    chosen = (ratings.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(grade)).cast("long").alias("grade"))
              .dropna().orderBy(F.xxhash64("id"), "id", "grade").limit(max_rated))
    rated = docs.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(text)).alias("text")).join(F.broadcast(chosen), "id")
    hashed = annotate(rated, lambda: lambda texts: [[np.array(sorted(features(t)), np.uint32).tobytes()
                                                     for t in texts.to_pylist()]], ["text"],
                      [T.StructField("words", T.BinaryType())], ["id", "grade"]).toPandas()
    if hashed.empty:
        return None
    hashed = hashed.sort_values(["id", "grade"])
    texts, grades = [np.frombuffer(w, np.uint32) for w in hashed["words"]], hashed["grade"].to_numpy()
    del hashed
    least = least_probability(texts, grades, select_grade, caught)
    model = OrdinalModel.fit(texts, grades)
    return OrdinalModel(model.weights, model.thresholds, select_grade, least)


def grade_documents(docs: DataFrame, model: OrdinalModel | None, text: str = "text",
                    keep: list[str] | None = None) -> DataFrame:
    """Adds ``expected_grade``, ``tail_probability`` (of reaching the model's
    grade of selection) and ``selected`` (it is at least the model's least one).

    A null text is graded as an empty one, by the thresholds alone. Without a
    model the grades are null and every row is selected. No shuffle.
    """
    def make():
        def compute(texts):
            if model is None:
                return [None] * len(texts), [None] * len(texts), [True] * len(texts)
            reach = [model.reach(features(t)) for t in texts.to_pylist()]
            tail = [model.tail(r) for r in reach]
            return [float(r.sum()) for r in reach], tail, [p >= model.least for p in tail]
        return compute

    return annotate(docs, make, [text], [T.StructField("expected_grade", T.DoubleType()),
                                         T.StructField("tail_probability", T.DoubleType()),
                                         T.StructField("selected", T.BooleanType())], keep)
