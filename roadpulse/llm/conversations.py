"""Repair of damaged conversations by the cheapest edits.

A training conversation reads: an optional system turn, then user and assistant
in turn, ending with the assistant. Turns can be kept, given another role or
deleted, and empty turns inserted. The edits of a conversation form a lattice:
a node for each place between two turns and each role that may have come last,
an arc with an integer cost for each edit. An auction finds the cheapest way
through it. Each node has a price, at first 0, that never exceeds the cost of
any arc out of it plus the price at the arc's end. A path grows from the start
along arcs that meet this bound; where none does, the last node's price rises
to the bound and the path shrinks by that node. When the path arrives, prices
are exact along every cheapest way, which then consists of arcs that meet the
bound ("tight" ones). Of those, the way with the least letters is traced.

Long conversations are cut into blocks, solved from the last to the first, so
that the work grows with their length. A conversation passes through one task as
an ordered stream. Only a letter or two per turn are held, as in its result;
texts go by one batch at a time.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.llm.common import map_batches, quoted, saved

WHITE_SPACE = " \t\n\v\f\r"
# Letters of the edits.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
UNFINISHED = 5  # a truncated turn that stays
# Who spoke last: nobody, system, user, assistant; and who must follow if a turn is made or given a role.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
BLOCK = 64
# Codes of turns: b blank, d duplicate; otherwise the role's initial, o for any other, in capitals if truncated.
BLANK, DUPLICATE, OTHER = "b", "d", "o"
LARGEST = 2 ** 63 - 1
OUT_ROWS, OUT_BYTES = 4_000, 2_000_000


def follows(last: int, speaker: int) -> bool:
    """Whether a turn of ``speaker`` may follow."""
    return speaker == NEXT[last] or (last == NOBODY and speaker == SYSTEM)


def arcs(codes: str, after: tuple[int, ...] | None) -> list[list[tuple[str, int, int]]]:
    """The lattice of a block: for each node its arcs as (letter, cost, node).

    Node 4 * i + s is the place before turn i with s as the last speaker; the
    last node is the end. ``after`` has the cost from each speaker at the
    block's end to the conversation's end; None if the block ends it.
    """
    end = 4 * (len(codes) + 1)
    found = []
    for place, code in enumerate(codes):
        for last in range(4):
            out = [(DELETE, COSTS[DELETE], 4 * (place + 1) + last), (INSERT, COSTS[INSERT], 4 * place + NEXT[last])]
            if code not in (BLANK, DUPLICATE):
                stay = UNFINISHED if code.isupper() else 0
                speaker = SPEAKERS.get(code.lower(), -1)
                if follows(last, speaker):
                    out.append((KEEP, COSTS[KEEP] + stay, 4 * (place + 1) + speaker))
                out.append((REROLE, COSTS[REROLE] + stay, 4 * (place + 1) + NEXT[last]))
            found.append(out)
    for last in range(4):
        if after is not None:
            found.append([("", after[last], end)])
        elif last in (NOBODY, ASSISTANT):
            found.append([("", 0, end)])
        else:
            found.append([(INSERT, COSTS[INSERT], end - 4 + NEXT[last])])
    return [*found, []]


@functools.lru_cache(256)
def auction(codes: str, after: tuple[int, ...] | None) -> tuple[list, list[int]]:
    """The lattice of a block and its prices, exact for all four starts."""
    lattice = arcs(codes, after)
    price, end = [0] * len(lattice), len(lattice) - 1
    for start in range(4):
        path = [start]
        while path[-1] != end:
            node = path[-1]
            bound, best = min((cost + price[to], to) for _, cost, to in lattice[node])
            if price[node] < bound:
                price[node] = bound
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
    return lattice, price


def trace(lattice: list, price: list[int], node: int) -> tuple[str, int]:
    """The least letters of a cheapest way from ``node``, and the last speaker before the end."""
    end = len(lattice) - 1
    tight = [[(letter, to) for letter, cost, to in out if price[i] == cost + price[to]] for i, out in enumerate(lattice)]
    leads = [False] * end + [True]
    for place in range(end - 4, -1, -4):
        for _ in range(3):  # insertions go around within a place
            for i in range(place, place + 4):
                leads[i] = leads[i] or any(leads[to] for _, to in tight[i])
    letters, before = [], node
    while node != end:
        before = node
        letter, node = min((letter, to) for letter, to in tight[node] if leads[to])
        letters.append(letter)
    return "".join(letters), before % 4


@functools.lru_cache(4096)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation; of several, the least letters."""
    blocks = [codes[i:i + BLOCK] for i in range(0, len(codes), BLOCK)] or [""]
    after: list[tuple[int, ...] | None] = [None]
    cost = 0
    for block in reversed(blocks):
        # What all starts have in common is set aside: prices stay small however long the conversation is.
        prices = auction(block, after[-1])[1][:4]
        cost += min(prices)
        after.append(tuple(p - min(prices) for p in prices))
    audit, last = [], NOBODY
    cost += after.pop()[NOBODY]
    for block in blocks:
        letters, last = trace(*auction(block, after.pop()), last)
        audit.append(letters)
    return cost, "".join(audit)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if len(held) >= OUT_ROWS or size >= OUT_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _judge(turns: Iterator[tuple]) -> tuple:
    codes, initials = [], []
    first = previous = None
    distinct = 0
    for _, turn, initial, code in turns:
        codes.append(code)
        initials.append(initial)
        if turn is not None and turn != previous:
            first = turn if first is None else first
            previous, distinct = turn, distinct + 1
    letters = "".join(codes)
    cost, audit = cheapest_edits(letters)
    gaps = 0 if first is None else min(previous - first + 1 - distinct, LARGEST)
    return (gaps, letters.count(BLANK), letters.count(DUPLICATE), sum(c.isupper() for c in letters),
            sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])), cost, audit)


def _arrow(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)


def _ordered(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns under plain names, with what orders turns of equal number: role, then the text's digest."""
    said = F.coalesce(F.col(quoted(text)), F.lit(" "))
    return turns.select(F.col(quoted(conv_id)).alias("conv"), F.col(quoted(turn)).cast("long").alias("turn"),
                        F.coalesce(F.col(quoted(role)), F.lit(" ")).alias("role"), F.sha2(said, 256).alias("digest"),
                        said.alias("text"))


def _code(initial: Column, text: Column, seen: Column) -> Column:
    last = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    known = F.when(initial.isin(*SPEAKERS), initial).otherwise(OTHER)
    return (F.when(last == "", BLANK).when(seen, DUPLICATE)
            .when(last.isin(".", "!", "?"), known).otherwise(F.upper(known)))


def find_repairs(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Per conversation its faults and the cheapest edits that repair it.

    Columns: the id, ``gaps`` in the turn numbers, turns that are ``blank``,
    ``duplicate`` (role and text said before) or ``truncated`` (not ending in
    ``.``, ``!`` or ``?``), each turn counted under the first that holds, ``illegal`` pairs of
    neighbouring roles, the ``cost``, and ``audit``, a letter for each edit: D
    delete, I insert, K keep, R another role.

    Turns come in the order of their numbers, those without one first; equal numbers
    by role, then by a digest of the text. Null roles and texts count as one
    space; an unknown role can't be kept. Turns without an id form one conversation.
    An empty table has no result. Other columns are ignored.
    """
    facts = _ordered(turns, conv_id, turn, role, text)
    said_before = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("turn")) > 1
    initial, kind = F.substring("role", 1, 1), facts.schema["conv"].dataType
    # The code without the look at earlier turns is made before the shuffle, so that texts stay where they are.
    narrow = (facts.select("conv", "turn", "role", "digest", _code(initial, F.col("text"), F.lit(False)).alias("code"))
              .repartition("conv").withColumn("seen", said_before)
              .sortWithinPartitions("conv", "turn", "role", "digest")
              .select("conv", "turn", initial.alias("initial"),
                      F.when(F.col("seen") & (F.col("code") != BLANK), DUPLICATE).otherwise(F.col("code")).alias("code")))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([T.StructField("conv", kind), *(T.StructField(c, T.LongType()) for c in counts),
                           T.StructField("audit", T.StringType())])
    arrow = pa.schema([(f.name, _arrow(f.dataType)) for f in schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv, *_judge(turns)) for conv, turns in groupby(_rows(batches), key=itemgetter(0)))
        yield from _batches(found, arrow)

    return map_batches(narrow, run, schema).withColumnRenamed("conv", conv_id)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns of one conversation after its edits; its audit comes first."""
    conv, audit = next(rows)[:2]
    last, place = NOBODY, 0
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(rows)[2:]
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = NAMES[NEXT[last]]
        last = SPEAKERS[role[0]]
        yield conv, place, role, text
        place += 1


def repaired_turns(turns: DataFrame, repairs: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """The turns after the edits that :func:`find_repairs` found for the same turns.

    Columns: the id, ``turn`` (0, 1, 2), ``role`` and ``text``; inserted turns
    have an empty text. A conversation's turns follow each other in one partition.
    """
    facts = _ordered(turns, conv_id, turn, role, text)
    audits = repairs.select(F.col(quoted(conv_id)).alias("conv"), "audit")
    both = (audits.unionByName(facts, allowMissingColumns=True).repartition("conv")
            .sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "role", "digest")
            .select("conv", "audit", "role", "text"))
    schema = T.StructType([T.StructField("conv", facts.schema["conv"].dataType), T.StructField("turn", T.LongType()),
                           T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    arrow = pa.schema([(f.name, _arrow(f.dataType)) for f in schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edited = (row for _, rows in groupby(_rows(batches), key=itemgetter(0)) for row in _edited(rows))
        yield from _batches(edited, arrow)

    return map_batches(both, run, schema).withColumnRenamed("conv", conv_id)


def transcript_digests(repaired: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read in the order of :func:`repaired_turns`."""
    schema = T.StructType([T.StructField("conv", repaired.schema[conv_id].dataType), T.StructField("sha256", T.StringType())])
    arrow = pa.schema([(f.name, _arrow(f.dataType)) for f in schema])

    def digest(turns: Iterator[tuple]) -> str:
        made = hashlib.sha256()
        for i, (_, role, text) in enumerate(turns):
            made.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        return made.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((conv, digest(turns)) for conv, turns in groupby(_rows(batches), key=itemgetter(0))), arrow)

    return map_batches(repaired.select(conv_id, "role", "text"), run, schema).withColumnRenamed("conv", conv_id)


def repair_summary(turns: DataFrame) -> DataFrame:
    """:func:`find_repairs` with ``repaired_sha256``, the digest of the repaired transcript."""
    repairs = saved(find_repairs(turns), "conversation-repairs")
    digests = transcript_digests(repaired_turns(turns, repairs)).withColumnRenamed("conv_id", "repaired_id")
    joined = repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left")
    nothing = hashlib.sha256().hexdigest()  # every turn was deleted
    return joined.select(*repairs.columns, F.coalesce("sha256", F.lit(nothing)).alias("repaired_sha256"))
