"""Mixing sources to target weights by hierarchical budgets.

Documents sit in a tree, e.g. domain, language, source. A token budget flows
from the root down in proportion to the weights of siblings. A branch can take
no more than its documents give in the allowed number of epochs; what it can't
take goes to its siblings first, and only what all of them can't take goes to
the level above. Each leaf reads its documents in a seeded order, whole epochs
first and then the prefix that fills its budget.

All steps are DataFrame functions. No leaf is gathered or sorted in one task:
a histogram over the seeded order finds the small range in which the prefix
ends, and only that range is sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.common import quoted, saved, small

ORDER_BITS, RANGE_BITS = 63, 12
SEPARATOR = "\x1f"


def estimated_tokens(text: str = "text") -> Column:
    """About four bytes a token; a null or empty text has none."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def divide(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Divides ``budget`` among siblings by ``weight``, none above its ``capacity``.

    Siblings fill up in the order of capacity / weight. With those before it
    full, each would leave a certain level (budget per weight) to the rest;
    the highest such level is the one at which the budget is used up.
    """
    siblings = Window.partitionBy(*parent)
    filling = siblings.orderBy(F.col("capacity") / F.col("weight"), "node")
    full = F.coalesce(F.sum("capacity").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (nodes.withColumn("level", (F.col("budget") - full) / rest)
            .withColumn("budget", F.least("capacity", F.col("weight") * F.max("level").over(siblings))).drop("level"))


def budgets(leaves: DataFrame, path: Sequence[str], share: float, max_epochs: int,
            weights: Mapping[tuple[str, ...], float]) -> DataFrame:
    """Adds the ``budget`` of each leaf. ``leaves``: path columns and ``tokens``."""
    known = F.create_map(*(F.lit(x) for k, w in weights.items() for x in (SEPARATOR.join(k), float(w)))) if weights else None

    def weight(depth: int) -> Column:
        return F.lit(1.0) if known is None else F.coalesce(known[F.concat_ws(SEPARATOR, *path[:depth])], F.lit(1.0))

    # A leaf below a branch left out takes nothing, so no level above counts on it.
    read = F.least(*(weight(depth) for depth in range(1, len(path) + 1)), F.lit(1.0)) > 0
    nodes = leaves.withColumn("root", F.lit(0)).withColumn("capacity", F.when(read, F.col("tokens") * float(max_epochs)).otherwise(0.0))
    nodes = nodes.withColumn("budget", share * F.sum("tokens").over(Window.partitionBy("root")))
    for depth in range(1, len(path) + 1):
        parent, own = ["root", *path[:depth - 1]], ["root", *path[:depth]]
        level = nodes.groupBy(*own).agg(F.sum("capacity").alias("capacity"), F.first("budget").alias("budget"))
        level = level.withColumn("node", F.col(path[depth - 1])).withColumn("weight", F.greatest(weight(depth), F.lit(1e-12)))
        nodes = nodes.drop("budget").join(divide(level, parent).select(*own, "budget"), own)
    return nodes.select(*path, "tokens", "budget")


def mix(docs: DataFrame, path: Mapping[str, Column], share: float = 0.5, max_epochs: int = 4,
        weights: Mapping[tuple[str, ...], float] | None = None, seed: int = 0, doc_id: str = "doc_id",
        tokens: Column | None = None) -> DataFrame:
    """The documents to train on, with ``tokens`` and ``copies``, how often each is read.

    ``path`` names the levels of the tree and how to compute them; nulls form
    a branch of their own, ``""``. The budget is ``share`` of all tokens.
    ``weights`` gives the weight of a branch among its siblings by its path,
    1 where absent; 0 leaves it out. A document without tokens is never
    chosen. Rows with equal ids share their place in the order and are taken
    or left together. A leaf exceeds its budget by less than one such place.
    """
    levels = [f"level{i}" for i in range(len(path))]
    rows = docs.select(*(F.col(quoted(c)).alias(f"kept{i}") for i, c in enumerate(docs.columns)),
                       F.col(quoted(doc_id)).alias("id"), (estimated_tokens() if tokens is None else tokens).alias("tokens"),
                       *(F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(levels, path.values())))
    narrow = saved(rows.select("id", *levels, "tokens").where("tokens > 0"), "mixing")
    leaves = budgets(narrow.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), levels, share, max_epochs, weights or {})
    epochs = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    leaves = small(saved(leaves.select(*levels, epochs.alias("epochs"), (F.col("budget") - epochs * F.col("tokens")).alias("rest")),
                         "mixing"))
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epochs", "id"), 64 - ORDER_BITS)
    placed = (narrow.join(leaves.where("rest >= 1"), levels).withColumn("place", order)
              .withColumn("range", F.shiftright("place", ORDER_BITS - RANGE_BITS)))
    up_to = Window.partitionBy(*levels).orderBy("range")
    ends = (placed.groupBy(*levels, "range", "rest").agg(F.sum("tokens").alias("sum"))
            .withColumn("before", F.sum("sum").over(up_to) - F.col("sum"))
            .where("before < rest AND rest <= before + sum").select(*levels, "range", "before"))
    within = Window.partitionBy(*levels).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    last = (placed.join(ends, [*levels, "range"])
            .withColumn("read", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
            .where("read < rest").groupBy(*levels).agg(F.max("place").alias("last")))
    cuts = small(saved(leaves.join(last, levels, "left"), "mixing"))
    chosen = rows.where("tokens > 0").join(cuts, levels).withColumn(
        "copies", (F.col("epochs") + F.coalesce(order <= F.col("last"), F.lit(False)).cast("int")).cast("int"))
    new = [*path, "tokens", "copies"]
    return chosen.where("copies > 0").select(
        *(F.col(f"kept{i}").alias(c) for i, c in enumerate(docs.columns) if c not in new),
        *(F.col(n).alias(c) for n, c in zip(levels, path)), "tokens", "copies")
