"""Quality rules on how a public tokenizer breaks up a text.

A vocabulary learned on ordinary text spends few tokens on ordinary text. So
characters per token, the share of tokens that are single bytes, and the
entropy of the tokens tell text from noise. What is ordinary differs between
languages and with the length of a text. So documents are compared with those of
their language that have about as many tokens. Noise makes every measure worse,
never better, so limits are drawn from the better part of those documents, which
noise leaves alone, and only on the worse side.
"""

from __future__ import annotations

import functools
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.llm.common import annotate, quoted, saved, small

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\v\f"
# A measure fails if it is worse than the BETTER quantile of its band by more than
# WIDTH times the distance from there to the BEST quantile, and by more than this
# least distance. Bytes are worse if there are more of them.
BETTER, BEST, WIDTH = 0.75, 0.9, 7.0
LEAST = {"chars_per_token": 0.02, "byte_share": 0.03, "token_entropy": 0.01}
WORSE_IF_MORE = {"byte_share"}


@functools.cache
def vocabulary(path: str):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def repeated_words(words: list[bytes], length: int = 3) -> int:
    """Words inside windows of ``length`` words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(length))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + length - max(i, end)
            end = i + length
    return covered


def text_measures(text: str, words: list[bytes]) -> tuple[int, int, int, int]:
    """Characters in words, symbols, repeated lines, repeated words."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def token_measures(texts: list[list[bytes]], path: str) -> list[tuple[float, float]]:
    """Per text: number of tokens, share of byte tokens, and token entropy as a
    share of the greatest that so many tokens allow. Words are encoded one by
    one, each distinct word of the batch once."""
    model, is_byte = vocabulary(path)
    number: dict[bytes, int] = {}
    at = [np.array([number.setdefault(w, len(number)) for w in words], np.int64) for words in texts]
    encoded = model.encode([w.decode() for w in number], num_threads=1)
    sizes = np.array([len(ids) for ids in encoded], np.int64)
    flat = np.fromiter((i for ids in encoded for i in ids), np.int64, int(sizes.sum()))
    starts = np.cumsum(sizes) - sizes
    out = []
    for words in at:
        size = sizes[words]
        n = int(size.sum())
        if not n:
            out.append((0, 0.0, 0.0))
            continue
        ids = flat[np.repeat(starts[words] - np.cumsum(size) + size, size) + np.arange(n)]
        counts = np.bincount(ids, minlength=len(is_byte))
        share = counts[counts > 0] / n
        entropy = float(-(share * np.log2(share)).sum())
        out.append((n, float(counts[is_byte].sum()) / n, entropy / np.log2(min(n, len(is_byte))) if n > 1 else 0.0))
    return out


def measure(docs: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds the counts and the token measures of every whole text; no shuffle."""
    def make():
        def compute(texts):
            texts = [t or "" for t in texts.to_pylist()]
            words = [t.encode().split() for t in texts]
            counts = [(len(w), *text_measures(t, w)) for t, w in zip(texts, words)]
            tokens = token_measures(words, model_file)
            columns = list(zip(*(c + t for c, t in zip(counts, tokens))))
            return [*columns, [c[1] / t[0] if t[0] else 0.0 for c, t in zip(counts, tokens)]]
        return compute

    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
    doubles = ["byte_share", "token_entropy", "chars_per_token"]
    return annotate(docs, make, [text], [*(T.StructField(c, T.LongType()) for c in longs),
                                         *(T.StructField(c, T.DoubleType()) for c in doubles)], keep)


def base_failed() -> Column:
    """Fewer than 50 words, or over half of the words in repeated passages."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(docs: DataFrame, model_file: str, lang: str = "lang", text: str = "text",
          keep: list[str] | None = None) -> DataFrame:
    """Adds the measures, ``base_failed`` and ``kept`` to every row.

    ``kept`` is false if the base rules fail, or if a token measure lies below
    the limit for the row's language and length (number of tokens, rounded down
    to a power of two). Limits come from all documents of the language that pass
    the base rules and have this length, half or twice of it, after the
    language's trend over lengths is taken off. Rows without a language form a
    group of their own. A null text counts as empty and fails. Repeated rows get
    equal results. Measures are written once to the shared folder, so the texts
    are read once; only sums and quantile summaries are shuffled.
    """
    keep = docs.columns if keep is None else keep
    names = {c: f"kept{i}" for i, c in enumerate(keep)}
    rows = docs.select(*(F.col(quoted(c)).alias(n) for c, n in names.items()), F.col(quoted(text)).alias("text"),
                       F.coalesce(F.col(quoted(lang)), F.lit("")).alias("language"))
    band = ["language", "magnitude"]
    measured = saved(measure(rows, model_file, "text", [*names.values(), "language"])
                     .withColumn("base_failed", base_failed())
                     .withColumn("magnitude", F.floor(F.log2(F.col("n_tokens") + 1))), "fertility")
    doublings = F.log2(F.col("n_tokens") + 1)
    turned = {m: -F.col(m) if m in WORSE_IF_MORE else F.col(m) for m in LEAST}
    trends = small(saved(measured.where(~F.col("base_failed")).groupBy("language")
                         .agg(*(F.regr_slope(v, doublings).alias(f"slope_{m}") for m, v in turned.items())), "fertility-trends"))
    levels = measured.join(trends, "language", "left").withColumns(
        {f"level_{m}": v - F.coalesce(F.col(f"slope_{m}"), F.lit(0.0)) * doublings for m, v in turned.items()})
    near = F.explode(F.array(*(F.col("magnitude") + i for i in (-1, 0, 1)))).alias("magnitude")
    quantiles = [F.percentile_approx(f"level_{m}", F.array(F.lit(BETTER), F.lit(BEST)), 1000).alias(f"q_{m}") for m in LEAST]
    bands = small(saved(levels.where(~F.col("base_failed")).select("language", near, *(f"level_{m}" for m in LEAST))
                        .groupBy(*band).agg(*quantiles), "fertility-bands"))
    inside = F.lit(True)
    for m, least in LEAST.items():
        q = F.col(f"q_{m}")
        inside &= F.col(f"level_{m}") >= q[0] - F.greatest(F.lit(least), WIDTH * (q[1] - q[0]))
    made = [c for c in measured.columns if c not in (*names.values(), *band)]
    return (levels.join(bands, band, "left")
            .select(*(F.col(n).alias(c) for c, n in names.items() if c not in (*made, "kept")), *made,
                    (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept")))
