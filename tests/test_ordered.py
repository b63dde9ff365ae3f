"""The sliced ordered scans agree with a plain per-key scan, hot keys and slice borders included."""

from __future__ import annotations

import numpy as np
import pytest
import pandas as pd
from pyspark.sql import functions as F

from roadpulse.operators.ordered import with_previous, with_prior_max, with_run_number


def sample(spark, n=3000, seed=7, null_share=0.01):
    rng = np.random.default_rng(seed)
    key = np.where(rng.random(n) < 0.4, 1, rng.integers(2, 30, n))  # one hot key with 40% of the rows
    key = key.astype(object)
    key[rng.random(n) < null_share] = None
    pdf = pd.DataFrame({"seq": np.arange(n, dtype="int64") * 3, "k": key,
                        "ts": rng.integers(0, 50_000, n).astype("int64"), "v": rng.integers(0, 100, n)})
    return pdf, spark.createDataFrame(pdf, "seq long, k long, ts long, v long")


@pytest.mark.parametrize("null_share,target_rows", [(0.01, None), (0.4, None), (0.01, 40), (0.4, 25)])
def test_previous_row(spark, null_share, target_rows):
    pdf, df = sample(spark, null_share=null_share)
    got = with_previous(df, "k", ["ts", "seq"], ["v", "ts"], slice_ms=997, target_rows=target_rows).toPandas()
    ordered = pdf.sort_values(["ts", "seq"])
    ordered["prev_v"] = ordered.groupby("k", dropna=False)["v"].shift(1)
    ordered["prev_ts"] = ordered.groupby("k", dropna=False)["ts"].shift(1)
    merged = got.merge(ordered[["seq", "prev_v", "prev_ts"]], on="seq", suffixes=("", "_exp"))
    assert len(merged) == len(pdf)
    for c in ("prev_v", "prev_ts"):
        a, e = merged[c].astype("float64"), merged[c + "_exp"].astype("float64")
        assert ((a == e) | (a.isna() & e.isna())).all()


def test_prior_max(spark):
    pdf, df = sample(spark, seed=3)
    got = with_prior_max(df, "k", "seq", "ts", "pm", slice_width=50).toPandas()
    ordered = pdf.sort_values("seq")
    ordered["pm"] = ordered.groupby("k", dropna=False)["ts"].transform(lambda s: s.cummax().shift(1))
    merged = got.merge(ordered[["seq", "pm"]], on="seq", suffixes=("", "_exp"))
    a, e = merged["pm"].astype("float64"), merged["pm_exp"].astype("float64")
    assert len(merged) == len(pdf) and ((a == e) | (a.isna() & e.isna())).all()


def test_run_number(spark):
    pdf, df = sample(spark, seed=5)
    got = with_run_number(df, "k", ["ts", "seq"], F.col("v") < 20, "run", slice_ms=1500, target_rows=30).toPandas()
    ordered = pdf.sort_values(["ts", "seq"])
    ordered["run"] = (ordered["v"] < 20).astype(int).groupby(ordered["k"], dropna=False).cumsum()
    merged = got.merge(ordered[["seq", "run"]], on="seq", suffixes=("", "_exp"))
    assert len(merged) == len(pdf) and (merged["run"] == merged["run_exp"]).all()


def test_gap_runs(spark):
    from roadpulse.operators.ordered import with_gap_runs
    pdf, df = sample(spark, seed=11)
    got = with_gap_runs(df, "k", ["ts", "seq"], 400, "run", slice_ms=2500, target_rows=30).toPandas()
    ordered = pdf.sort_values(["ts", "seq"])
    step = ordered.groupby("k", dropna=False)["ts"].diff()
    opens = (step.isna() | (step > 400)).astype(int)
    ordered["run"] = opens.groupby(ordered["k"], dropna=False).cumsum()
    merged = got.merge(ordered[["seq", "run"]], on="seq", suffixes=("", "_exp"))
    assert len(merged) == len(pdf) and (merged["run"] == merged["run_exp"]).all()


def test_rank_and_next(spark):
    from roadpulse.operators.ordered import with_rank_and_next
    pdf, df = sample(spark, seed=13)
    got = with_rank_and_next(df, "k", ["ts", "seq"], "v", "rank", "next_v", slice_ms=700, target_rows=30).toPandas()
    ordered = pdf.sort_values(["ts", "seq"])
    ordered["rank"] = ordered.groupby("k", dropna=False).cumcount() + 1
    ordered["next_v"] = ordered.groupby("k", dropna=False)["v"].shift(-1)
    merged = got.merge(ordered[["seq", "rank", "next_v"]], on="seq", suffixes=("", "_exp"))
    assert len(merged) == len(pdf) and (merged["rank"] == merged["rank_exp"]).all()
    a, e = merged["next_v"].astype("float64"), merged["next_v_exp"].astype("float64")
    assert ((a == e) | (a.isna() & e.isna())).all()



def test_heavy_keys_get_narrower_slices(spark):
    from roadpulse.operators.ordered import SLICE, with_key_slice
    _, df = sample(spark, seed=17)
    sliced = with_key_slice(df.where(F.col("k").isNotNull()), "k", "ts", 1_000_000, target_rows=100)
    per_slice = sliced.groupBy("k", SLICE).count()
    hot = per_slice.where(F.col("k") == 1)
    assert hot.count() > 5
    assert hot.agg(F.max("count")).first()[0] < 400
    assert per_slice.where(F.col("k") != 1).groupBy("k").count().agg(F.max("count")).first()[0] == 1


@pytest.mark.parametrize("times", [
    lambda n: [0] + [10_000_000 + i for i in range(n - 1)],  # one stray time long before the others
    lambda n: [5_000_000 + i % 40 for i in range(n)],  # a burst within a few milliseconds
    lambda n: [7_000_000] * n,  # a clock that stands still
])
def test_crowded_slices_are_cut_whatever_the_times(spark, times):
    from roadpulse.operators.ordered import SLICE, with_key_slice
    pdf = pd.DataFrame({"seq": range(2000), "k": 1, "ts": times(2000)})
    df = spark.createDataFrame(pdf, "seq long, k long, ts long")
    sliced = with_key_slice(df, "k", ["ts", "seq"], 3_600_000, target_rows=100)
    assert sliced.groupBy(SLICE).count().agg(F.max("count")).first()[0] <= 100
    got = with_previous(df, "k", ["ts", "seq"], ["seq"], target_rows=100).toPandas().sort_values(["ts", "seq"])
    assert got["prev_seq"].iloc[1:].tolist() == got["seq"].iloc[:-1].tolist()
