"""What share of each feeding catch comes from each spawning stock.

Counting each fish for its likeliest stock is biased: fish of similar stocks go to the wrong
one more often than they come back. Instead the shares are those that make the genotypes of
the whole catch most likely.

All catches are fitted at once in a few rounds. In a round every task adds up, for its fish, the
slope and curvature of the fit by the shares; a catch's next shares follow from these sums,
whose size depends on the number of stocks alone. The slope also bounds how far the
fit can still rise, which ends a catch's rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.plans.genetics import feeding_likelihoods
from shoal.session import default_partitions, materialize

#: A catch is done when no shares can have a mean log-likelihood higher by more than this.
TOLERANCE = 2e-4
#: How far to go towards the best shares of the quadratic model. No share in use becomes 0 in
#: one round, so every fish keeps a likelihood.
TOWARDS = 0.99
#: Passes over the stocks for the best shares of the quadratic model.
SWEEPS = 200

_STATE = "Pop_name string, samples long, shares array<double>, fit double, gap double, trial array<double>"
_SUMS = "Pop_name string, n long, fit double, slope array<double>, curvature array<double>"


def fit_sums(logs: np.ndarray, shares: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Summed over fish (rows of ``logs``): log-likelihood under ``shares``, its slope and its curvature.

    Likelihoods are taken relative to a fish's highest, so none vanishes however small it is.
    """
    highest = logs.max(axis=1)
    likely = np.exp(logs - highest[:, None])
    mixed = likely @ shares
    likely /= mixed[:, None]
    return float((np.log(mixed) + highest).sum()), likely.sum(axis=0), likely.T @ likely


def better_shares(shares: np.ndarray, slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Shares with a higher fit, by its mean ``slope`` and ``curvature`` at ``shares``."""
    # The minimum of q'Cq / 2 - (2 slope - 1)'q over q >= 0, one stock after another
    goal, left = shares.copy(), curvature @ shares - 2 * slope + 1
    steepness = np.maximum(np.diag(curvature), 1e-12)
    for _ in range(SWEEPS):
        before = goal.copy()
        for j in range(len(goal)):
            change = max(-goal[j], -left[j] / steepness[j])
            if change:
                goal[j] += change
                left += change * curvature[j]
        if np.abs(goal - before).max() < 1e-9:
            break
    found = shares + TOWARDS * (goal - shares)
    return found / found.sum()


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of sums for each catch of a task."""
    totals: dict[str, list] = {}
    for batch in batches:
        names = batch.column("Pop_name").to_pandas()
        logs = batch.column("sums").flatten().to_numpy().reshape(len(names), -1)
        trials = batch.column("trial")
        for name, rows in names.groupby(names).indices.items():
            shares = trials[int(rows[0])].values.to_numpy()
            own = [len(rows), *fit_sums(logs[rows], shares)]
            totals[name] = [a + b for a, b in zip(totals[name], own)] if name in totals else own
    rows = [{"Pop_name": k, "n": n, "fit": f, "slope": s, "curvature": c.ravel()} for k, (n, f, s, c) in totals.items()]
    if rows:
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("Pop_name", pa.string()), ("n", pa.int64()), ("fit", pa.float64()),
            ("slope", pa.list_(pa.float64())), ("curvature", pa.list_(pa.float64())),
        ]))


def _next_trial(sums: pd.DataFrame) -> pd.DataFrame:
    """A catch's state after its trial shares were judged by all tasks; the sums carry the old state."""
    old, n = sums.iloc[0], int(sums["n"].sum())
    shares, trial, fit = np.array(old["shares"]), np.array(old["trial"]), sums["total"].sum() / n
    gap = old["gap"]
    if fit >= old["fit"]:
        slope = np.sum(sums["slope"].tolist(), axis=0) / n
        curvature = np.sum(sums["curvature"].tolist(), axis=0).reshape(len(trial), -1) / n
        shares, gap = trial, slope.max() - 1
        trial = better_shares(shares, slope, curvature)
    else:  # too far: the fit is sure to rise close to the old shares
        fit, trial = old["fit"], shares + (trial - shares) / 4
    return pd.DataFrame([{"Pop_name": old["Pop_name"], "samples": n, "shares": shares, "fit": fit, "gap": gap, "trial": trial}])


def stock_composition(calls: DataFrame, samples: DataFrame) -> DataFrame:
    """``caught_pop``, ``stock_pop``, ``samples`` and ``share`` for every catch and stock.

    A catch is all feeding fish of one population with a call of two bases; fish without a population are
    in none. The shares of a catch sum to 1. Without spawning fish there are no rows.
    """
    stocks, fish = feeding_likelihoods(calls, samples)
    spark = calls.sparkSession
    if not stocks:
        return spark.createDataFrame([], "caught_pop string, stock_pop string, samples long, share double")
    # fish of a catch lie together, so a task has sums of few catches; a large catch is spread
    caught = fish.where("Pop_name is not null").select("Pop_name", "Sample_id", "sums")
    caught = materialize(caught.repartitionByRange(default_partitions(spark), "Pop_name", "Sample_id").drop("Sample_id"), "caught-fish")
    even = F.array_repeat(F.lit(1 / len(stocks)), len(stocks))
    open_ = materialize(caught.select("Pop_name").distinct().select(
        "Pop_name", F.lit(0).cast("long").alias("samples"), even.alias("shares"), F.lit(float("-inf")).alias("fit"),
        F.lit(float("inf")).alias("gap"), even.alias("trial"),
    ), "catches")
    done = open_.limit(0)
    while not open_.isEmpty():
        sums = caught.join(open_.select("Pop_name", "trial"), "Pop_name").mapInArrow(_add_up, _SUMS)
        judged = sums.withColumnRenamed("fit", "total").join(open_.drop("samples"), "Pop_name")
        state = materialize(judged.groupBy("Pop_name").applyInPandas(_next_trial, _STATE), "catches")
        done, open_ = done.unionByName(state.where(F.col("gap") <= TOLERANCE)), state.where(F.col("gap") > TOLERANCE)
    names = F.array(*map(F.lit, stocks))
    return done.select("Pop_name", "samples", F.posexplode("shares").alias("at", "share")).select(
        F.col("Pop_name").alias("caught_pop"), F.get(names, F.col("at")).alias("stock_pop"), "samples", "share"
    )
