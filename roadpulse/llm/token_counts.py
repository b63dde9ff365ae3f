"""Exact token counts without building tokens, by a compiled transducer.

The merge rules of a sentencepiece BPE vocabulary are compiled into a
deterministic finite-state transducer whose transitions carry the number of
tokens they emit. It rests on one property of BPE: a cut of a text into
pieces is the encoder's result exactly if every two neighbouring pieces,
encoded together, stay apart. So a state only needs to hold, for each place
where the current piece may have begun, the piece before it and the tokens
counted up to there. States are compiled when a text first reaches them.

A chunk of text acts as a map from entry state to exit state and count. No
piece continues across the start of a word, so a chunk with a space in it
sends every entry state to one exit state; only its head depends on the entry.
Such maps compose associatively (:func:`compose`), and a document's chunks
are combined in a balanced scan.
"""

from __future__ import annotations

import functools
import re
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadpulse.llm.common import annotate

SPACE = "▁"
CHUNK = 4096
MAX_STATES = 400_000
MAX_WORDS = 500_000
NEVER = float("inf")


class ChunkMap(NamedTuple):
    """What a chunk does to any entry state: ``head`` is read from that state;
    if the chunk holds a word start, ``tokens`` follow and ``state`` is the exit."""

    head: str
    resets: bool
    tokens: int = 0
    state: int = 0


class Transducer:
    """Counts the tokens of a sentencepiece BPE vocabulary with byte fallback."""

    def __init__(self, ranks: dict[str, float]):
        """``ranks``: each piece with its merge order, lowest first."""
        self.ranks = ranks
        self.last_merge = {piece: self._last_merge(piece) for piece in ranks}
        self.pieces = {p for p, parts in self.last_merge.items() if parts is not None}
        self.open = {p[:k] for p in self.pieces for k in range(1, len(p))}
        self.sides = {p: (self._side(p, 0), self._side(p, 1)) for p in self.pieces}
        self._clear()

    @classmethod
    def load(cls, path: str) -> Transducer:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return cls({model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size())
                    if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))})

    def _clear(self) -> None:
        self.apart: dict[tuple[str, str], bool] = {}
        self.states: list[tuple] = [((None, "", 0),)]
        self.number = {self.states[0]: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        self.words: dict[str, int] = {}

    def _last_merge(self, piece: str) -> tuple[str, ...] | None:
        """The two parts that merge last into ``piece``; () for a single
        character, None if the merges never produce the piece."""
        parts = list(piece)
        if len(parts) == 1:
            return ()
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                return None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts)

    def _side(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The symbols that stand at one end of ``piece`` while it is being
        merged, each with the rank of the merge that absorbs it."""
        symbols, until = [(piece, NEVER)], NEVER
        while parts := self.last_merge[piece]:
            until, piece = self.ranks[piece], parts[side]
            symbols.append((piece, until))
        return symbols[::-1]

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether encoding ``a + b`` gives these two pieces."""
        known = self.apart.get((a, b))
        if known is None:
            known = self.apart[a, b] = self._stay_apart(a, b)
        return known

    def _stay_apart(self, a: str, b: str) -> bool:
        left = self.sides[a][1] if a in self.sides else [(a, NEVER)]
        right = self.sides[b][0] if b in self.sides else [(b, NEVER)]
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = left[i], right[j]
            # Of equal ranks the merge further left comes first.
            if (rank := self.ranks.get(x + y, NEVER)) < x_until and rank <= y_until and rank < NEVER:
                return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """The transition of ``state`` by ``char``: next state, tokens emitted."""
        if char not in self.ranks:  # encoded as bytes, which never merge
            move = 0, self.rest(state) + len(char.encode("utf-8", "surrogatepass"))
        else:
            starts, now = [], None
            for before, part, tokens in self.states[state]:
                part += char
                if now is None and (part in self.pieces or len(part) == 1) and (
                        before is None or self.stay_apart(before, part)):
                    now = part, "", tokens + 1
                if part in self.open:
                    starts.append((before, part, tokens))
            starts.append(now)
            emitted = min(s[2] for s in starts)
            key = tuple((before, part, tokens - emitted) for before, part, tokens in starts)
            if key not in self.number:
                self.number[key] = len(self.states)
                self.states.append(key)
                self.moves.append({})
            move = self.number[key], emitted
        self.moves[state][char] = move
        return move

    def rest(self, state: int) -> int:
        """Tokens still to be emitted if the text ends in ``state``."""
        return self.states[state][-1][2]

    def run(self, state: int, text: str) -> tuple[int, int]:
        tokens, moves = 0, self.moves
        for char in text:
            state, emitted = moves[state].get(char) or self._compile(state, char)
            tokens += emitted
        return state, tokens

    def word(self, word: str) -> int:
        """Tokens of one word with the space before it."""
        tokens = self.words.get(word)
        if tokens is None:
            state, tokens = self.run(0, SPACE + word.replace(" ", SPACE))
            tokens += self.rest(state)
            if len(word) <= 64:
                self.words[word] = tokens
        return tokens

    def chunk(self, text: str) -> ChunkMap:
        """The map of a chunk. A word starts at a space behind another character."""
        if "  " in text:
            head, *words = re.split("(?<=[^ ]) ", text)
        else:
            head, *words = text.split(" ")
            if text[0] == " ":
                head = " " + words.pop(0)
        head = head.replace(" ", SPACE)
        if not words:
            return ChunkMap(head, False)
        state, tokens = self.run(0, SPACE + words.pop().replace(" ", SPACE))
        return ChunkMap(head, True, tokens + sum(map(self.word, words)), state)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two chunks in a row."""
        if not a.resets:
            return b._replace(head=a.head + b.head)
        state, tokens = self.run(a.state, b.head)
        if not b.resets:
            return a._replace(tokens=a.tokens + tokens, state=state)
        return ChunkMap(a.head, True, a.tokens + tokens + self.rest(state) + b.tokens, b.state)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        if len(self.states) > MAX_STATES or len(self.words) > MAX_WORDS:
            self._clear()
        text = " " + text.replace(SPACE, " ")
        maps = [self.chunk(text[i:i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:  # a balanced scan: neighbours combine in each round
            pairs = [self.compose(*maps[i:i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[len(pairs) * 2:]
        state, tokens = self.run(0, maps[0].head)
        if maps[0].resets:
            return tokens + self.rest(state) + maps[0].tokens + self.rest(maps[0].state)
        return tokens + self.rest(state)


@functools.cache
def transducer(path: str) -> Transducer:
    """One per Python worker, kept between its tasks."""
    return Transducer.load(path)


def count_tokens(docs: DataFrame, model_file: str, max_tokens: int = 4096, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Adds ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``max_tokens``) to every row, as the sentencepiece library counts them.

    A null or empty text has 0 tokens. Rows are independent, so repeated rows
    get equal results; columns of the same names are replaced. One pass over
    the texts, no shuffle; a worker keeps at most MAX_STATES compiled states
    and MAX_WORDS counted words and starts afresh beyond that.
    """
    def make():
        count = transducer(model_file).count

        def compute(texts):
            tokens = [count(t) for t in texts.to_pylist()]
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast("int64")
            return n_bytes, tokens, [n > max_tokens for n in tokens]
        return compute

    return annotate(docs, make, [text], [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
                                         T.StructField("over_limit", T.BooleanType())], keep)
