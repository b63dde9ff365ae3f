"""Web archives written and read back. All pages here are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import random
from pathlib import Path

import zstandard
from pyspark.sql import functions as F

from roadpulse.llm import web_archive as wa
from roadpulse.session import run_folder


def expected(rows: list[tuple], revisit_from: int = 0) -> list[tuple]:
    found = []
    for page, _, html in rows:
        payload = (html or "").encode()
        same = [p for p, _, h in rows if (h or "") == (html or "") and p is not None]
        original = max(same, default=None) if len(payload) >= revisit_from else None
        revisit = original is not None and page != original
        found.append((None if page is None else str(page), len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                      "revisit" if revisit else "response", str(original) if revisit else None, True))
    return sorted(found, key=str)


def odd_pages() -> list[tuple]:
    rng = random.Random(4)
    words = ["<p>", "</p>", "news", "Größe", "слово", "\r\n\r\n", "WARC/1.1\r\n", wa.EMPTY_FRAME]
    pages = [(i, f"http://example.com/{i}?q=a b\r\nc", " ".join(rng.choices(words, k=rng.randint(0, 300)))) for i in range(400)]
    pages += [(1000 + i, None, pages[i % 7][2]) for i in range(60)]
    return pages + [(2000, "x", None), (2001, "x", ""), (None, "x", "alone"), (None, "x", pages[0][2]), (1001, "y", pages[1][2]),
                    (2002, "é", "long " * 900_000)]


def test_every_page_comes_back(spark):
    pages = odd_pages()
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumns(
        {"sha1": F.lit("mine"), "original": F.lit(0), "id": F.lit(0)})
    for revisit_from, archive_bytes in ((0, wa.ARCHIVE_BYTES), (500, 20_000)):
        folder = f"{run_folder(spark, 'test-archive')}/records"
        wa.write_archives(df.repartition(3), folder, revisit_from=revisit_from, archive_bytes=archive_bytes)
        found = wa.read_archives(spark, folder).collect()
        assert sorted(map(tuple, found), key=str) == expected(pages, revisit_from)


def test_archives_begin_with_a_dictionary_that_helps():
    rows = [wa.record(str(i), "u", f"<html><body>page {i} {'menu about contact ' * 9}</body></html>".encode(), "00" * 20, None, "d")
            for i in range(3000)]
    made = list(wa.archives(iter(rows), archive_bytes=30_000))
    plain = sum(len(zstandard.ZstdCompressor(wa.LEVEL).compress(r)) for r in rows)
    assert all(a[:4] == b"\x5d\x2a\x4d\x18" for a in made)
    assert sum(map(len, made)) < plain / 2
    assert [b for a in made for _, b in wa.read_archive(a)] == [r[r.index(b"\r\n\r\n") + 4:-4] for r in rows]


def test_no_pages(spark):
    folder = f"{run_folder(spark, 'test-archive')}/records"
    wa.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert Path(folder.removeprefix("file:")).exists() and wa.read_archives(spark, folder).count() == 0
