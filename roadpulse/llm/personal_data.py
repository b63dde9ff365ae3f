"""Personal data in texts: fixed patterns, and identifiers found by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers have patterns
of their own. For other identifiers (keys, account or document numbers) there
are no labelled examples. Three imperfect labelers vote on every word that
holds a digit: one on its form, one on words near it from a list, one on the
punctuation before it. Expectation-maximisation estimates from how they agree
how reliable each is, and so how likely each candidate is an identifier. Those
likelihoods train the span classifier, which decides alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.llm.common import annotate, map_batches, quoted, slices

KINDS = ("email", "ip", "card", "phone", "identifier")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HINT = re.compile("[0-9@]")
WORD = re.compile(r"""[^\s"'`<>()\[\]{},;=:|]+""")
DIGIT = re.compile("[0-9]")

# What the form labeler takes for identifiers, and for ordinary numbers.
IDENTIFIER = re.compile(r"[0-9a-fA-F-]{24,}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}|[0-9]{3}-[0-9]{2}-[0-9]{4}|(?=.*[a-z])(?=.*[A-Z])[\w+/-]{16,}={0,2}")
NUMBER = re.compile(r"[$€£]?[0-9]{1,7}(?:[.,/-][0-9]{1,4}){0,3}(?:%|st|nd|rd|th|[a-z]{1,2})?\.?")
# Words that announce an identifier, and words that announce an ordinary number.
ANNOUNCE = re.compile(r"\b(?:token|secret|password|passwd|key|passport|ssn|iban|account|licen[cs]e|login|credential|id)\b", re.I)
COUNTED = re.compile(r"\b(?:page|chapter|figure|table|version|year|section|volume|in|of)\s*$", re.I)
ASSIGNED = re.compile(r"[=:]\s*[\"'`]?$")

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> list[Span]:
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > end and LOCAL.match(text[start - 1]):
                start -= 1
            if start < at:
                end = domain.end()
                found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    return found


def base_spans(text: str) -> list[Span]:
    """Spans with a pattern of their own, by start, then kind."""
    found = emails(text)
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def candidates(text: str, taken: Sequence[Span]) -> list[tuple[int, int, tuple[int, ...], tuple[int, ...]]]:
    """Words of six characters or more with a digit, outside the spans already
    ``taken``: start, end, votes (0 none, 1 no, 2 yes) and features."""
    covered = np.zeros(len(text) + 1, bool) if taken else None
    for start, _, end in taken:
        covered[start:end] = True
    found = []
    for m in WORD.finditer(text):
        word = m[0].rstrip(".!?")
        start, end = m.start(), m.start() + len(word)
        if len(word) < 6 or not DIGIT.search(word) or (taken and covered[start:end].any()):
            continue
        before = text[max(0, start - 40):start]
        announced, assigned = bool(ANNOUNCE.search(before)), bool(ASSIGNED.search(before))
        form = 2 if IDENTIFIER.fullmatch(word) else 1 if NUMBER.fullmatch(word) else 0
        votes = form, 2 if announced else 1 if COUNTED.search(before) else 0, 2 if assigned else 1
        digits = len(DIGIT.findall(word))
        found.append((start, end, votes, (min(len(word) // 6, 7), 4 * digits // len(word), int(word.isalnum()),
                                          int(word.lower() == word), int(announced), int(assigned))))
    return found


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """For each pattern of votes, how likely it marks an identifier.

    Two classes; each labeler votes independently given the class, with
    probabilities that expectation-maximisation finds. It starts from the
    share of "yes" among the votes cast.
    """
    cast = (votes > 0).sum(1)
    likely = ((votes == 2).sum(1) + 0.5) / (cast + 1)
    for _ in range(rounds):
        log_odds = np.zeros(len(votes))
        for side, weight in ((1, counts * likely), (-1, counts * (1 - likely))):
            log_odds += side * np.log(weight.sum() + 1)
            for labeler in votes.T:
                share = (np.bincount(labeler, weight, 3) + 0.1) / (weight.sum() + 0.3)
                log_odds += side * np.log(share[labeler])
        likely = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return likely


def one_hot(features: np.ndarray) -> np.ndarray:
    return np.concatenate([np.eye(8)[np.clip(features, 0, 7)].reshape(len(features), -1), np.ones((len(features), 1))], 1)


def train_classifier(features: np.ndarray, likely: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Logistic regression on candidates weighted by how often they occur."""
    x, share = one_hot(features), counts / counts.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-x @ weights))
        weights -= 2 * (x.T @ (share * (guess - likely)) + 1e-4 * weights)
    return weights


def learn(docs: DataFrame, text: str = "text") -> np.ndarray | None:
    """Trains the span classifier on every candidate of every text; None if
    there is none. Tasks count equal votes and features, so the driver gets a
    table whose size depends on the number of features, not of documents."""
    def count(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                seen = Counter(votes + features for t in part.column("text").to_pylist() if t and DIGIT.search(t)
                               for _, _, votes, features in candidates(t, base_spans(t)))
                yield pa.RecordBatch.from_arrays([pa.array(map(list, seen), pa.list_(pa.int32())),
                                                  pa.array(seen.values(), pa.int64())], names=["seen", "n"])

    counted = (map_batches(docs.select(F.col(quoted(text)).alias("text")), count, "seen array<int>, n long")
               .groupBy("seen").agg(F.sum("n").alias("n")).collect())
    if not counted:
        return None
    counted.sort()
    seen, counts = np.array([r.seen for r in counted]), np.array([r.n for r in counted], float)
    return train_classifier(seen[:, 3:], estimate_reliability(seen[:, :3], counts), counts)


def find_spans(text: str | None, weights: np.ndarray | None, least: float = 0.9) -> list[Span]:
    """All spans of a text, by start, then kind."""
    if not text or not HINT.search(text):
        return []
    spans = base_spans(text)
    found = candidates(text, spans) if weights is not None else []
    if found:
        sure = one_hot(np.array([features for *_, features in found])) @ weights >= np.log(least / (1 - least))
        spans = sorted(spans + [(c[0], 4, c[1]) for c, s in zip(found, sure) if s])
    return spans


def detect(docs: DataFrame, weights: np.ndarray | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``pii_kinds``, ``pii_starts`` and ``pii_ends`` (code points, end
    exclusive), arrays with an entry per span. A null or empty text has none.
    Rows are independent, so repeated rows get equal spans; no shuffle."""
    def make():
        def compute(texts):
            spans = [find_spans(t, weights) for t in texts.to_pylist()]
            return [[KINDS[k] for _, k, _ in s] for s in spans], [[a for a, _, _ in s] for s in spans], [
                [b for _, _, b in s] for s in spans]
        return compute

    return annotate(docs, make, [text], [T.StructField("pii_kinds", T.ArrayType(T.StringType())),
                                         T.StructField("pii_starts", T.ArrayType(T.LongType())),
                                         T.StructField("pii_ends", T.ArrayType(T.LongType()))], keep)


def redact(docs: DataFrame, weights: np.ndarray | None, text: str = "text") -> DataFrame:
    """Replaces every span in ``text`` by its kind in brackets, e.g. ``[EMAIL]``;
    overlapping spans are replaced together. Other columns stay."""
    def make():
        def clean(t):
            out, end = [], 0
            for start, kind, stop in find_spans(t, weights):
                if start >= end:
                    out += [t[end:start], f"[{KINDS[kind].upper()}]"]
                end = max(end, stop)
            return "".join([*out, t[end:]]) if out else t
        return lambda texts: [[clean(t) for t in texts.to_pylist()]]

    changed = annotate(docs, make, [text], [T.StructField(text, T.StringType())])
    return changed.select(*map(quoted, docs.columns))
