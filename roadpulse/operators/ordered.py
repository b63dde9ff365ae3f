"""Order-dependent scans per key that stay safe when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so
one chatty tracker can stall a job. Here each key's rows are cut into time
slices, the window runs per (key, slice), and the little that crosses a slice
border -- the last row, a running maximum, a count -- is carried over from a
per-slice summary. The summary has one row per (key, slice), and its own
window runs over slices, not rows. Results do not depend on the slice width;
only task sizes do. Slices that hold very many rows are cut again, and rows
without a key form one more group, sliced the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default slice width: one hour of device time (ts in epoch milliseconds).
DEFAULT_SLICE_MS = 3_600_000
# Slices with more rows than this are cut into narrower ones.
DEFAULT_TARGET_ROWS = 1_000_000

SLICE = "_slice"


def _slice_start(order_col: str, width: int) -> Column:
    c = F.col(order_col)
    return (c - F.pmod(c, F.lit(width))).cast("long")


def with_slice(df: DataFrame, order_col: str = "ts", width: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Adds the slice of each row: the multiple of ``width`` at or below ``order_col``."""
    return df.withColumn(SLICE, _slice_start(order_col, width))


def with_key_slice(df: DataFrame, key: str, order: str | Sequence[str], width: int,
                   target_rows: int | None = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Adds the slice of each row, so that no (key, slice) holds many more than ``target_rows`` rows.

    Slices are counted, and those above the target are cut into narrower ones
    until none is left: a burst within one second is split as well as a busy
    day, and a stray time changes nothing. Rows that share one value of the
    first order column are cut by the others, the last of which is an integer
    such as an arrival position. Counting reads the key and order columns once, before the plan
    is built; only where it finds crowded slices does the plan look them up
    in a broadcast table of at most rows / ``target_rows`` entries.
    """
    order = [order] if isinstance(order, str) else list(order)
    sliced = with_slice(df, order[0], width)
    while target_rows:
        crowded = (sliced.groupBy(F.col(key).alias("_crowded_key"), F.col(SLICE).alias("_crowded_slice"))
                   .count().where(F.col("count") > target_rows).drop("count"))
        if (width == 1 and len(order) == 1) or crowded.isEmpty():
            break
        found = sliced.join(F.broadcast(crowded), (F.col(key) == F.col("_crowded_key"))
                            & (F.col(SLICE) == F.col("_crowded_slice")), "left")
        is_crowded = F.col("_crowded_slice").isNotNull()
        if width == 1:
            parts = [F.when(is_crowded, F.col(c)).alias(c) for c in order[1:-1]]
            part = F.when(is_crowded, _slice_start(order[-1], target_rows)).otherwise(F.lit(0))
            return (found.withColumn(SLICE, F.struct(F.col(SLICE).alias("start"), *parts, part.alias("part")))
                    .drop("_crowded_key", "_crowded_slice"))
        width = max(1, width // 64)
        sliced = (found.withColumn(SLICE, F.when(is_crowded, _slice_start(order[0], width)).otherwise(F.col(SLICE)))
                  .drop("_crowded_key", "_crowded_slice"))
    return sliced


def with_previous(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                  prefix: str = "prev_", slice_ms: int = DEFAULT_SLICE_MS,
                  target_rows: int | None = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Adds ``prefix + c`` for every ``c`` in ``carry``: the value on the row
    just before, per ``key``, in ``order`` (whose first column is the ``ts``
    used for slicing). The key's first row gets nulls. ``order`` must be a
    total order within a key (end it with a unique column).

    Plan: one shuffle on (key, slice) feeds one window that yields both the
    lags and a last-row-of-slice marker; the marked rows (one per slice) get
    the previous slice's last row from a window over slices and are joined
    back on (key, slice), so only that small side moves again. Slices with
    more than ``target_rows`` rows are cut (:func:`with_key_slice`).
    """
    return _per_key(df, key, lambda rows, k: _previous(rows, k, list(order), list(carry), prefix, slice_ms,
                                                       target_rows))


def _per_key(df: DataFrame, key: str, scan) -> DataFrame:
    """Run ``scan(rows, key)`` with the key in a struct: structs of a null are
    equal, so rows without a key group and join like any other key's. The
    struct replaces the key, so both readings of the rows need the same
    columns and share one shuffle."""
    rest = [c for c in df.columns if c != key]
    out = scan(df.select(*rest, F.struct(key).alias("_key")), "_key")
    made = [c for c in out.columns if c not in (*df.columns, "_key")]
    return out.select(*[F.col("_key")[key].alias(key) if c == key else F.col(c) for c in df.columns], *made)


def _previous(df: DataFrame, key: str, order: list[str], carry: list[str], prefix: str,
              slice_ms: int, target_rows: int | None) -> DataFrame:
    tie = order[-1]
    sliced = with_key_slice(df, key, order, slice_ms, target_rows)
    within = Window.partitionBy(key, SLICE).orderBy(*order)
    lagged = sliced.select(
        "*",
        *[F.lag(c).over(within).alias(prefix + c) for c in carry],
        F.lag(F.col(tie)).over(within).isNull().alias("_is_first"),
        F.lead(F.col(tie)).over(within).isNull().alias("_is_last"),
    )
    across = Window.partitionBy(key).orderBy(SLICE)
    boundary = (lagged.where(F.col("_is_last"))
                .select(key, SLICE, F.lag(F.struct(*[F.col(c).alias(c) for c in carry])).over(across).alias("_carry")))
    joined = lagged.join(boundary, [key, SLICE], "left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("_is_first"), F.col("_carry")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
          for c in carry],
    )


def with_prior_max(df: DataFrame, key: str, order_col: str, value_col: str, out_col: str,
                   slice_width: int = 10_000_000) -> DataFrame:
    """Adds ``out_col``: the greatest ``value_col`` among the same key's rows
    strictly earlier in ``order_col`` (unique), null if none.

    Slices are ranges of ``order_col`` of ``slice_width``; with a unique order
    column such as an arrival offset, no (key, slice) group can exceed
    ``slice_width`` rows. Per-slice maxima, a partial aggregate, are carried
    forward with a running maximum over earlier slices.
    """
    return _per_key(df, key, lambda rows, k: _prior_max(rows, k, order_col, value_col, out_col, slice_width))


def _prior_max(df: DataFrame, key: str, order_col: str, value_col: str, out_col: str,
               slice_width: int) -> DataFrame:
    sliced = with_slice(df, order_col, slice_width)
    before = Window.partitionBy(key, SLICE).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local_max", F.max(value_col).over(before))
    earlier = Window.partitionBy(key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = (sliced.groupBy(key, SLICE).agg(F.max(value_col).alias("_slice_max"))
               .select(key, SLICE, F.max("_slice_max").over(earlier).alias("_carry_max")))
    joined = local.join(carried, [key, SLICE], "left")
    return joined.select(*df.columns, F.greatest(F.col("_local_max"), F.col("_carry_max")).alias(out_col))


def with_run_number(df: DataFrame, key: str, order: Sequence[str], starts: Column, out_col: str,
                    slice_ms: int = DEFAULT_SLICE_MS, target_rows: int | None = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Adds ``out_col``: how many rows up to and including this one, per
    ``key`` in ``order``, satisfy ``starts`` -- so a run (trip, episode) is
    numbered 1, 2, 3 from the rows that open it.

    Counts within a slice come from a running sum; each slice's last row has
    its total, which is carried to later slices. One shuffle of the input.
    """
    return _per_key(df, key, lambda rows, k: _run_number(rows, k, list(order), starts, out_col, slice_ms,
                                                         target_rows))


def _run_number(df: DataFrame, key: str, order: list[str], starts: Column, out_col: str,
                slice_ms: int, target_rows: int | None) -> DataFrame:
    sliced = with_key_slice(df, key, order, slice_ms, target_rows).withColumn("_start", starts.cast("long"))
    within = Window.partitionBy(key, SLICE).orderBy(*order)
    local = sliced.select("*", F.sum("_start").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("_local_runs"),
                          F.lead(F.lit(True)).over(within).isNull().alias("_is_last"))
    earlier = Window.partitionBy(key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = local.where(F.col("_is_last")).select(
        key, SLICE, F.coalesce(F.sum("_local_runs").over(earlier), F.lit(0)).alias("_before"))
    joined = local.join(carried, [key, SLICE], "left")
    return joined.select(*df.columns, (F.col("_before") + F.col("_local_runs")).alias(out_col))


def with_gap_runs(df: DataFrame, key: str, order: Sequence[str], gap: int, out_col: str,
                  slice_ms: int = DEFAULT_SLICE_MS, target_rows: int | None = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Adds ``out_col``: the run number (1, 2, 3 per key in ``order``) where a
    new run opens at a key's first row and wherever ``order[0]`` exceeds the
    row before it by more than ``gap`` -- sessionization by a time gap.

    One window pass per (key, slice) yields each row's local gap test and
    running count; the per-slice summary (first and last time, local count)
    decides whether each slice's first row opens a run and how many runs came
    before it. One shuffle of the input, as in :func:`with_previous`.
    """
    return _per_key(df, key, lambda rows, k: _gap_runs(rows, k, list(order), gap, out_col, slice_ms, target_rows))


def _gap_runs(df: DataFrame, key: str, order: list[str], gap: int, out_col: str, slice_ms: int,
              target_rows: int | None) -> DataFrame:
    t, tie = order[0], order[-1]
    sliced = with_key_slice(df, key, order, slice_ms, target_rows)
    within = Window.partitionBy(key, SLICE).orderBy(*order)
    step = F.col(t) - F.lag(t).over(within)
    local = sliced.select(
        "*",
        F.lag(F.col(tie)).over(within).isNull().alias("_is_first"),
        F.lead(F.col(tie)).over(within).isNull().alias("_is_last"),
        F.sum(F.coalesce((step > gap).cast("long"), F.lit(0))).over(
            within.rowsBetween(Window.unboundedPreceding, 0)).alias("_local_runs"),
        F.first(t).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("_slice_first"),
    )
    across = Window.partitionBy(key).orderBy(SLICE)
    prev_last = F.lag(t).over(across)
    summary = local.where(F.col("_is_last")).select(
        key, SLICE, "_local_runs",
        (prev_last.isNull() | ((F.col("_slice_first") - prev_last) > gap)).cast("long").alias("_first_opens"))
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        key, SLICE, "_first_opens",
        F.coalesce(F.sum(F.col("_local_runs") + F.col("_first_opens")).over(earlier), F.lit(0)).alias("_before"))
    joined = local.join(carried, [key, SLICE], "left")
    return joined.select(*df.columns,
                         (F.col("_before") + F.col("_first_opens") + F.col("_local_runs")).alias(out_col))


def with_rank_and_next(df: DataFrame, key: str, order: Sequence[str], next_of: str, rank_col: str,
                       next_col: str, slice_ms: int = DEFAULT_SLICE_MS,
                       target_rows: int | None = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Adds ``rank_col`` (1, 2, 3 per key in ``order``) and ``next_col`` (the
    ``next_of`` value of the key's following row, null on its last row) in
    one sliced pass: ranks continue from the row counts of earlier slices,
    and a slice's last row takes the next slice's first value.
    """
    return _per_key(df, key, lambda rows, k: _rank_and_next(rows, k, list(order), next_of, rank_col, next_col,
                                                            slice_ms, target_rows))


def _rank_and_next(df: DataFrame, key: str, order: list[str], next_of: str, rank_col: str, next_col: str,
                   slice_ms: int, target_rows: int | None) -> DataFrame:
    t, tie = order[0], order[-1]
    sliced = with_key_slice(df, key, order, slice_ms, target_rows)
    within = Window.partitionBy(key, SLICE).orderBy(*order)
    local = sliced.select(
        "*",
        F.row_number().over(within).alias("_local_rank"),
        F.lead(F.col(next_of)).over(within).alias("_local_next"),
        F.lead(F.col(tie)).over(within).isNull().alias("_is_last"),
        F.first(F.col(next_of)).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("_slice_first"),
    )
    across = Window.partitionBy(key).orderBy(SLICE)
    carried = local.where(F.col("_is_last")).select(
        key, SLICE,
        F.coalesce(F.sum("_local_rank").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.lead("_slice_first").over(across).alias("_next_slice_first"))
    joined = local.join(carried, [key, SLICE], "left")
    return joined.select(
        *df.columns, (F.col("_before") + F.col("_local_rank")).alias(rank_col),
        F.when(F.col("_is_last"), F.col("_next_slice_first")).otherwise(F.col("_local_next")).alias(next_col))


def with_latest_state(rows: DataFrame, states: DataFrame, key: str, time: str, place: str, columns: Sequence[str],
                      slice_ms: int = DEFAULT_SLICE_MS, target_rows: int | None = DEFAULT_TARGET_ROWS) -> DataFrame:
    """``rows`` with ``columns`` of the same key's latest state at or before each row's ``time``.

    The latest state is the one with the greatest (``time``, ``place``), where
    ``place`` is an integer below 2^62. A row without any such state gets
    nulls; states without a key or time are left out. Rows and states are
    merged into one ordered scan that carries the last state forward, so no
    row is compared with every state of its key.
    """
    known = states.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        key, time, F.col(place).cast("long").alias("_place"), F.struct(*columns).alias("_state"))
    # Rows follow the states of the same time; the hash spreads many rows of one instant over slices.
    after = F.lit(2 ** 62) + F.pmod(F.xxhash64(*rows.columns), F.lit(2 ** 30))
    asking = rows.select(key, time, after.alias("_place"), F.struct(*rows.columns).alias("_row"))
    merged = known.unionByName(asking, allowMissingColumns=True)
    found = _per_key(merged, key, lambda both, k: _latest_state(both, k, [time, "_place"], slice_ms, target_rows))
    return found.where(F.col("_row").isNotNull()).select("_row.*", *[F.col("_found")[c].alias(c) for c in columns])


def _latest_state(df: DataFrame, key: str, order: list[str], slice_ms: int, target_rows: int | None) -> DataFrame:
    sliced = with_key_slice(df, key, order, slice_ms, target_rows)
    within = Window.partitionBy(key, SLICE).orderBy(*order)
    local = sliced.select(
        "*",
        F.last("_state", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("_local"),
        F.lead(F.lit(True)).over(within).isNull().alias("_is_last"))
    earlier = Window.partitionBy(key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = local.where(F.col("_is_last")).select(
        key, SLICE, F.last("_local", ignorenulls=True).over(earlier).alias("_carried"))
    joined = local.join(carried, [key, SLICE], "left")
    return joined.select(*df.columns, F.coalesce("_local", "_carried").alias("_found"))
