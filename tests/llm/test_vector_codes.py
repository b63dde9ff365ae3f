"""Vector codes against plain integer arithmetic."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from roadpulse.llm import vector_codes as vc


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list, list[tuple]]:
    """Codebooks and (id, code, error), by comparing every part with every entry in Python integers."""
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = max(1, -(-max(len(v) for _, v in kept) // parts))
    whole = [[math.floor(256 * x) for x in v] + [0] * (parts * size - len(v)) for _, v in kept]
    cut = [[v[p * size:(p + 1) * size] for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def find(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = [[] for _ in book]
            for v in cut:
                groups[find(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(groups, book)]
    found = [[find(v[p], books[p]) for p in range(parts)] for v in cut]
    return books, [(i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for (i, _), f in zip(kept, found)]


def test_nearest_entry_with_ties_and_any_length():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 4, 5, 8, 11):
        entries = rng.integers(-3, 4, (20, size))
        parts = rng.integers(-4, 5, (500, size))
        entry, distance = vc.nearest(parts, entries)
        all_pairs = ((parts[:, None] - entries[None]) ** 2).sum(2)
        assert (entry == all_pairs.argmin(1)).all() and (distance == all_pairs.min(1)).all()


@pytest.mark.parametrize("width", [32, 40, 3])
def test_codes_equal_plain_arithmetic(spark, width):
    rng = random.Random(width)
    rows = [(i * 7 % 301, [rng.gauss(0, 0.3) for _ in range(width)]) for i in range(300)]
    rows += [(500 + i, rows[i % 3][1]) for i in range(50)]
    rows += [(-1, None), (-2, [math.nan] * width), (-3, [None] + [0.5] * (width - 1)), (-4, [math.inf] * width), (600, [0.25])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    books = vc.learn_codebooks(df)
    expected_books, expected = plain_codes(rows, 16, 64, 2)
    assert books.tolist() == expected_books
    assert sorted(map(tuple, vc.encode(df, books).collect())) == sorted(expected)


def test_errors_by_label_and_odd_tables(spark):
    rows = [(1, [0.5] * 16, "a", 3), (2, [0.25] * 16, None, 3), (3, [1e300] * 16, None, 3), (3, [1e300] * 16, "a", 3),
            (None, [0.125], "b", 3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, code int")
    found = vc.compress(df).collect()
    books = vc.learn_codebooks(df)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel().tolist()).encode()).hexdigest()
    assert [r.vec_id for r in found].count(3) == 2 and {r.codebooks_sha256 for r in found} == {digest}
    assert all(r.error == 0 and r.label_error == 0 for r in found)
    assert vc.compress(df.limit(0)).count() == 0
    assert vc.compress(df.selectExpr("vec_id", "CAST(NULL AS array<float>) AS embedding", "label")).count() == 0
