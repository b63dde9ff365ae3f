"""Hashed words of whole Arrow batches, without Python objects per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
# All ASCII characters but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(32))) * SPREAD
    x = (x ^ (x >> np.uint64(32))) * SPREAD
    return x ^ (x >> np.uint64(32))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each begins; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def hashed_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z in lower case, and the words per text.

    Words are runs of bytes that are not ``separators`` (a flag per byte).
    """
    raw, offsets = utf8(texts)
    data = np.full(len(raw) + len(texts) + 1, 32, np.uint8)  # a blank before every text
    data[np.arange(len(raw)) + np.repeat(np.arange(1, len(texts) + 1), np.diff(offsets))] = raw
    inside = ~separators[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    n_words = np.bincount(np.searchsorted(offsets[:-1] + np.arange(1, len(texts) + 1), starts, side="right") - 1,
                          minlength=len(texts))
    if not len(starts):
        return np.zeros(0, np.uint64), n_words
    size = np.flatnonzero(~inside[1:] & inside[:-1]) + 1 - starts
    first = np.cumsum(size) - size
    power = np.cumprod(np.full(int(size.max()), BASE))
    letters = data[inside]
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint64) + np.uint64(1)
    place = np.arange(len(letters)) - np.repeat(first, size)
    return mix(np.add.reduceat(letters * power[place], first)), n_words
