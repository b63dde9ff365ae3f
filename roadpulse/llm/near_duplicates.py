"""Near-duplicate groups by b-bit MinHash, confirmed on full shingle sets.

1. Every text becomes its set of distinct word shingles. Texts with equal sets
   collapse into one representative, the least id.
2. Representatives get MinHash minima. Bands of full minima are the keys of
   candidate buckets; one low bit of each minimum is kept, packed into words.
   Members of a bucket are compared with the bucket's least member by counting
   equal bits, corrected for bits that agree by chance.
3. What these candidate links join is a neighbourhood: every true link lies
   within one. There, full sets decide. Large neighbourhoods are cut into
   blocks, and each pair of blocks is a task of bounded size that returns
   links that span what is connected, not all pairs.
4. Connected components of the confirmed links give the groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.llm.common import annotate, quoted, saved, ship
from roadpulse.llm.words import hashed_words, mix

BANDS, BAND_ROWS = 32, 5  # a pair at similarity 0.8 shares no bucket with probability 3e-6
HASHES = BANDS * BAND_ROWS
BIT_WORDS = -(-HASHES // 64)
LOOSE = 0.4  # estimated similarity from which a candidate link counts
MARGIN = 0.2  # over four standard deviations of an estimate from HASHES bits
# A block of a neighbourhood has about so many shingles and texts at most.
BLOCK_SHINGLES, BLOCK_TEXTS = 3_000_000, 16_384
SET_TEXTS = 1 << 16  # texts whose numbers fit beside a 48-bit hash


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 48-bit hashes in order, one after
    another, and how many each text has. Words are runs without ASCII white
    space, A-Z in lower case; a text shorter than a shingle is one shingle."""
    if len(texts) > SET_TEXTS:
        parts = [shingle_sets(texts.slice(i, SET_TEXTS), length) for i in range(0, len(texts), SET_TEXTS)]
        shingles, counts = map(np.concatenate, zip(*parts))
        return shingles, counts
    words, n_words = hashed_words(texts)
    if not len(words):
        return words, n_words
    doc = np.repeat(np.arange(len(texts)), n_words)
    last = np.cumsum(n_words)
    at = np.arange(len(words))
    whole = (at + length <= last[doc]) | ((at == (last - n_words)[doc]) & (n_words[doc] < length))
    shingles = np.zeros(len(words), np.uint64)
    for i in range(length):
        there = np.flatnonzero(at + i < last[doc])
        shingles[there] = mix(shingles[there] + words[there + i])
    key = np.sort(doc[whole].astype(np.uint64) << np.uint64(48) | shingles[whole] >> np.uint64(16))
    key = key[np.concatenate([[True], key[1:] != key[:-1]])]
    return key & np.uint64((1 << 48) - 1), np.bincount((key >> np.uint64(48)).astype(np.int64), minlength=len(texts))


def signatures(shingles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per non-empty set: the key of each band, and the packed low bits of the minima."""
    rng = np.random.default_rng(1)
    factors = rng.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)
    starts = np.cumsum(counts) - counts
    base = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    minima = np.stack([np.minimum.reduceat((base ^ (base >> np.uint32(15))) * f ^ np.uint32(f >> 7), starts)
                       for f in factors], 1)
    bands = np.zeros((len(counts), BANDS), np.uint64)
    for row in range(BAND_ROWS):
        bands = mix(bands + minima[:, row::BAND_ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
    bits = np.zeros((len(counts), BIT_WORDS * 64), np.uint8)
    bits[:, :HASHES] = mix(minima.astype(np.uint64)) & np.uint64(1)
    return bands, np.packbits(bits, axis=1, bitorder="little").view(np.int64)


def sketches(docs: DataFrame, length: int) -> DataFrame:
    """Per row: id, number of distinct shingles, a fingerprint of the set, band keys, packed bits."""
    def make():
        def compute(texts):
            shingles, counts = shingle_sets(texts, length)
            full = counts > 0
            prints, bands, bits = (np.zeros((len(counts), n), np.int64) for n in (2, BANDS, BIT_WORDS))
            if full.any():
                starts = (np.cumsum(counts) - counts)[full]
                for k in range(2):
                    prints[full, k] = np.add.reduceat(mix(shingles + np.uint64(k + 1)), starts).view(np.int64)
                keys, bits[full] = signatures(shingles, counts[full])
                bands[full] = keys.view(np.int64)
            ends = np.arange(len(counts) + 1, dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends * BANDS), pa.array(bands.ravel()))
            packed = pa.ListArray.from_arrays(pa.array(ends * BIT_WORDS), pa.array(bits.ravel()))
            return pa.array(counts), pa.array(prints[:, 0]), pa.array(prints[:, 1]), lists, packed
        return compute

    longs = T.ArrayType(T.LongType())
    return annotate(docs, make, ["text"], [*(T.StructField(c, T.LongType()) for c in ("n_shingles", "print1", "print2")),
                                           T.StructField("bands", longs), T.StructField("bits", longs)], ["id"])


def similarity(a: str, b: str) -> F.Column:
    """Estimated from packed bits: bits of different minima agree half the time."""
    differ = sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(BIT_WORDS)), F.lit(0))
    return 1 - 2 * differ / HASHES


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) between each member of a bucket and its least member."""
    members = sets.select("id", "bits", F.posexplode("bands").alias("band", "key"))
    buckets = (members.groupBy("band", "key").agg(F.min(F.struct("id", "bits")).alias("least"), F.count("*").alias("n"))
               .where("n > 1").select("band", "key", F.col("least.id").alias("a"), F.col("least.bits").alias("a_bits")))
    return (members.join(buckets, ["band", "key"]).where((F.col("id") != F.col("a")) & (similarity("bits", "a_bits") >= LOOSE))
            .select("a", F.col("id").alias("b")).distinct())


def connected(links: DataFrame) -> DataFrame:
    """The least id that each linked id is connected with: (id, component).

    Each round links everything around a node to the node's least neighbour,
    first what is greater than the node, then what is smaller. The links turn
    into stars in a number of rounds that grows with the logarithm of the
    longest path. Rounds are written to the shared folder.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
                  "components")
    before = None
    while True:
        both = links.union(links.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        links = (both.join(least, "node").where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
                 .distinct())
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = saved(links.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
                                                    .alias("a"), F.col("least").alias("b")).distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state


def confirmed(ids: np.ndarray, bits: np.ndarray, shingles: np.ndarray, counts: np.ndarray,
              percent: int) -> list[tuple[int, int]]:
    """Links among the given sets that connect exactly what all links of at
    least ``percent`` similarity connect.

    Each set is first compared with the most similar member of every group
    found so far, then with all members of groups it isn't linked to yet,
    unless their bits or sizes rule them out.
    """
    _, shingles = np.unique(shingles, return_inverse=True)
    starts = np.cumsum(counts) - counts
    marked = np.zeros(int(shingles.max()) + 1, np.int64)
    group = np.arange(len(ids))
    links = []
    for i in range(1, len(ids)):
        small, large = np.minimum(counts[:i], counts[i]), np.maximum(counts[:i], counts[i])
        guess = 1 - 2 * np.bitwise_count(bits[:i] ^ bits[i]).sum(1, dtype=np.int64) / HASHES
        near = np.flatnonzero((100 * small >= percent * large) & (guess >= percent / 100 - MARGIN))
        if not len(near):
            continue
        own = shingles[starts[i]:starts[i] + counts[i]]
        marked[own] = 1
        near = near[np.argsort(-guess[near], kind="stable")]
        first = near[np.unique(group[near], return_index=True)[1]]
        for tried in (first, None):
            tried = near[group[near] != group[i]] if tried is None else tried
            if not len(tried):
                continue
            size = counts[tried]
            ends = np.cumsum(size)
            places = np.repeat(starts[tried] - ends + size, size) + np.arange(ends[-1])
            common = np.add.reduceat(marked[shingles[places]], ends - size)
            for j in tried[100 * common >= percent * (size + counts[i] - common)]:
                if group[j] != group[i]:
                    links.append((int(ids[i]), int(ids[j])))
                    group[group == group[j]] = group[i]
        marked[own] = 0
    return links


def confirm(docs: DataFrame, sets: DataFrame, length: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) within the neighbourhoods of candidate links."""
    near = connected(candidate_links(sets))
    blocks = (near.join(sets.select("id", "n_shingles"), "id").groupBy("component")
              .agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks")))
    members = saved(near.join(blocks, "component"), "neighbourhoods")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = (docs.join(members, "id").select("id", "text", "component", block.alias("block"), other.alias("other"))
             .select("id", "text", "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.filter(pc.match_substring_regex(table.column("text"), r"[^ \t\n\v\f\r]")).sort_by("id")
        shingles, counts = shingle_sets(table.column("text").combine_chunks(), length)
        bits = signatures(shingles, counts)[1].view(np.uint64)
        links = confirmed(table.column("id").to_numpy(), bits, shingles, counts, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    ship(docs.sparkSession)
    return tasks.groupBy("component", "x", "y").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 5,
                    percent: int = 80) -> DataFrame:
    """Per row: the id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``length``-word shingles are at least
    ``percent`` similar; ``component_id`` is the least id reachable through
    links. ``kept`` marks the row with that id. Null and empty texts have no
    shingles and no links. Rows that share an id count as one document; rows
    with a null id follow rows of equal text and are kept if there is none.
    Other columns are ignored.
    """
    docs = docs.select(F.col(quoted(doc_id)).cast("long").alias("id"), F.col(quoted(text)).alias("text"))
    rows = saved(sketches(docs, length), "sketches")
    same = ["n_shingles", "print1", "print2"]
    full = rows.where("n_shingles > 0 AND id IS NOT NULL")
    sets = saved(full.groupBy(*same).agg(F.min(F.struct("id", "bands", "bits")).alias("s"))
                 .select(*same, "s.*"), "distinct-sets")
    groups = connected(confirm(docs, sets, length, percent))
    component = (sets.select(*same, "id").join(groups, "id", "left")
                 .select(*same, F.coalesce("component", "id").alias("component")))
    return (rows.select("id", *same).join(component, same, "left")
            .select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(quoted(doc_id)).eqNullSafe(F.col("component_id"))))
