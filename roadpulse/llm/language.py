"""Language identification by rank-order n-gram profiles.

Each language is described by its most frequent letter n-grams (one to three
letters, words padded with a blank), ranked by count over its training
documents. A document's own most frequent n-grams are ranked the same way;
its distance to a language is how far out of place they are in that profile.
"""

from __future__ import annotations

import functools
import unicodedata
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.llm.common import annotate, map_batches, slices

PROFILE_SIZE = 300
UNKNOWN = "und"
BIGRAM, SINGLE = np.uint64(1 << 63), np.uint64(3 << 62)
PLANES = 0x20000  # characters beyond have no case: ideographs, and tags and marks that are no letters


@functools.cache
def letters() -> tuple[np.ndarray, np.ndarray]:
    """For each character: its lower-case code (0 if it ends a word), and
    whether it is a letter. Combining marks belong to words but are no letters."""
    fold, letter = np.zeros(PLANES + 1, np.uint64), np.zeros(PLANES + 1, bool)
    for code in range(PLANES):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            fold[code], letter[code] = ord(low) if len(low) == 1 else code, True
        elif unicodedata.category(char)[0] == "M":
            fold[code] = code
    return fold, letter


@functools.cache
def rare(code: int) -> tuple[int, bool]:
    """The same for a character beyond those planes."""
    letter = chr(code).isalpha()
    return code if letter or unicodedata.category(chr(code))[0] == "M" else 0, letter


def ngrams(text: str | None) -> np.ndarray:
    """Codes of all n-grams of a text, with repeats; empty without letters."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    fold, letter = letters()
    near = np.minimum(codes, PLANES)
    far = np.flatnonzero(codes >= PLANES)
    known = [rare(c) for c in codes[far].tolist()]
    if not (letter[near].any() or any(is_letter for _, is_letter in known)):
        return np.zeros(0, np.uint64)
    x = np.zeros(len(codes) + 2, np.uint64)
    x[1:-1] = fold[near]
    x[far + 1] = [code for code, _ in known]
    inside = x > 0
    x = x[inside | np.roll(inside, 1) | (np.arange(len(x)) == 0)]  # one blank between words
    shift = np.uint64(21)
    pairs = x[:-1] << shift | x[1:]
    triples = (pairs[:-1] << shift | x[2:])[x[1:-1] > 0]
    return np.concatenate([triples, pairs[pairs > 0] | BIGRAM, x[x > 0] | SINGLE])


def top_ngrams(text: str | None, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by code."""
    grams, counts = np.unique(ngrams(text), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, lang: str = "lang", text: str = "text",
                   size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The ranked n-grams of every language that ``docs`` name.

    Counts cover all texts: tasks count their own documents, and one row per
    (language, n-gram, task batch) is shuffled. Rows without a text or a
    language teach nothing. Only ``size`` n-grams per language reach the driver.
    """
    def count(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found = defaultdict(list)
                for name, t in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    found[name].append(ngrams(t))
                for name, grams in found.items():
                    grams, n = np.unique(np.concatenate(grams), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)],
                        names=["lang", "gram", "n"])

    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = (map_batches(known, count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.select("lang", "gram", rank.alias("rank")).where(F.col("rank") <= size).toPandas()
    return {name: rows.sort_values("rank")["gram"].to_numpy(np.int64).view(np.uint64)
            for name, rows in top.groupby("lang")}


class Identifier:
    """Compares documents with all profiles at once."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
        self.names, self.size = sorted(profiles), size
        self.grams = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.uint64)]))
        self.ranks = np.full((len(self.grams) + 1, len(self.names)), -1, np.int32)
        for k, name in enumerate(self.names):
            self.ranks[np.searchsorted(self.grams, profiles[name]), k] = np.arange(len(profiles[name]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 - distance / greatest possible distance."""
        top = top_ngrams(text, self.size)
        if not len(top) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[at]
        places = np.abs(ranks - np.arange(len(top))[:, None])
        distance = np.where(ranks < 0, self.size, places).sum(0)
        best = int(distance.argmin())
        return self.names[best], 1 - float(distance[best]) / (self.size * len(top))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to every row, from the text alone.

    ``und`` with score 0 stands for a text that is null or has no letter, and
    for every text if there are no profiles. Of equally near languages the
    first by name wins. Columns of these names are replaced. No shuffle.
    """
    def make():
        predict = Identifier(profiles)
        return lambda texts: list(zip(*map(predict, texts.to_pylist()))) or [[], []]

    return annotate(docs, make, [text], [T.StructField("lang_pred", T.StringType()),
                                         T.StructField("score", T.DoubleType())], keep)
