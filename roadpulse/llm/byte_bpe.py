"""Byte-level BPE encoding and decoding as a reduction over a tree of halves.

A long text is halved until its parts are short, the parts are encoded, and
neighbours are joined. A join re-encodes only a window around the border. The
window grows on either side until it reaches a place where the split pattern
always ends a match, whatever stands around it: a white space after a visible
character, or a punctuation mark after a letter or digit. Tokens outside the
window are then those of the whole text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadpulse.llm.common import annotate, map_batches

# The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 256
WINDOW_CHARS = 64
SAFE_CUT = re.compile(r"(?<=\S)[ \n]|(?<=[^\W_])[,.;:!?、。！，？]")


class ByteBPE:
    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        self.leaf_chars = leaf_chars
        self.leaf = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks,
                                      special_tokens={}).encode_ordinary
        self.bytes = {i: b for b, i in ranks.items()}

    @classmethod
    def load(cls, path: str) -> ByteBPE:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.leaf(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, border: int, left: list[int], right: list[int]) -> list[int]:
        start, end = self._window(text, border)
        left_end = len(left) - self._tokens(reversed(left), text[start:border])
        right_start = self._tokens(right, text[border:end])
        return left[:left_end] + (self.leaf(text[start:end]) if start < end else []) + right[right_start:]

    def _window(self, text: str, border: int) -> tuple[int, int]:
        """The nearest safe cuts at or before and at or after ``border``."""
        if SAFE_CUT.match(text, border):
            return border, border
        reach = WINDOW_CHARS
        while True:
            first = max(border - reach, 0)
            cuts = [m.start() for m in SAFE_CUT.finditer(text, first, border)]
            if cuts or not first:
                break
            reach *= 2
        after = SAFE_CUT.search(text, border)
        return (cuts[-1] if cuts else 0), (after.start() if after else len(text))

    def _tokens(self, ids, text: str) -> int:
        """How many of ``ids`` make up ``text``."""
        size, n = len(text.encode()), 0
        ids = iter(ids)
        while size > 0:
            size -= len(self.bytes[next(ids)])
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@functools.cache
def codec(path: str) -> ByteBPE:
    """One per Python worker, kept between its tasks."""
    return ByteBPE.load(path)


def encode_documents(docs: DataFrame, ranks_file: str, text: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """Adds ``token_ids`` (array of int) to every row.

    A null or empty text gives an empty array. Rows are independent: no
    shuffle, and repeated rows get equal ids. A column of that name is replaced.
    """
    def make():
        encode = codec(ranks_file).encode
        return lambda texts: [[encode(t or "") for t in texts.to_pylist()]]

    return annotate(docs, make, [text], [T.StructField("token_ids", T.ArrayType(T.IntegerType()))], keep)


def decode_documents(encoded: DataFrame, ranks_file: str, keep: list[str] | None = None) -> DataFrame:
    """Adds ``decoded``, the text that ``token_ids`` stand for (null for null ids)."""
    def run(batches):
        import pyarrow as pa

        decode = codec(ranks_file).decode
        for batch in batches:
            ids = batch.column("token_ids").to_pylist()
            texts = [None if i is None else decode(i).decode("utf-8", "replace") for i in ids]
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=[*kept, "decoded"])

    kept = [c for c in (encoded.columns if keep is None else keep) if c != "decoded"]
    schema = T.StructType([*[encoded.schema[c] for c in kept], T.StructField("decoded", T.StringType())])
    return map_batches(encoded.select(*{*kept, "token_ids"}), run, schema)


def round_trip_digests(docs: DataFrame, ranks_file: str, text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Encodes and decodes every text and adds ``n_tokens``, ``ids_sha256`` (of
    the decimal ids joined by commas) and ``decoded_sha256`` (of the decoded
    bytes), so that two systems can compare encodings without moving them."""
    def make():
        own = codec(ranks_file)
        decimal = {i: str(i) for i in own.bytes}

        def compute(texts):
            counts, ids_sha, decoded_sha = [], [], []
            for t in texts.to_pylist():
                ids = own.encode(t or "")
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                decoded_sha.append(hashlib.sha256(own.decode(ids)).hexdigest())
            return counts, ids_sha, decoded_sha
        return compute

    return annotate(docs, make, [text], [T.StructField("n_tokens", T.LongType()),
                                         T.StructField("ids_sha256", T.StringType()),
                                         T.StructField("decoded_sha256", T.StringType())], keep)
