"""Shares of stocks in catches against long runs of expectation-maximisation; likelihoods are made up for the tests."""

import math

import numpy as np
import pytest

from shoal.plans import jobs, mixed_stocks
from shoal.plans.genetics import feeding_likelihoods


def fit(logs, shares):
    top = logs.max(axis=1)
    return float((np.log(np.exp(logs - top[:, None]) @ shares) + top).mean())


def highest_fit(logs, rounds=20_000):
    likely = np.exp(logs - logs.max(axis=1)[:, None])
    shares = np.full(logs.shape[1], 1 / logs.shape[1])
    for _ in range(rounds):
        shares = shares * (likely / (likely @ shares)[:, None]).mean(axis=0)
    return fit(logs, shares)


@pytest.mark.parametrize("spread", [0.3, 5.0, 2000.0])
def test_rounds_reach_the_highest_fit(spread):
    """Alike stocks, clear ones, and likelihoods far below the smallest number."""
    draw = np.random.default_rng(3)
    for fish, stocks in ((1, 4), (7, 12), (300, 9)):
        logs = draw.normal(-500, spread, (fish, stocks))
        shares, best, trial = None, -math.inf, np.full(stocks, 1 / stocks)
        for _ in range(60):
            total, slope, curvature = mixed_stocks.fit_sums(logs, trial)
            if total / fish < best:
                trial = shares + (trial - shares) / 4
                continue
            shares, best = trial, total / fish
            if slope.max() / fish - 1 <= mixed_stocks.TOLERANCE:
                break
            trial = mixed_stocks.better_shares(shares, slope / fish, curvature / fish)
        assert shares.sum() == pytest.approx(1) and shares.min() >= 0
        assert fit(logs, shares) >= highest_fit(logs) - 0.001


def test_composition_of_delivered_catches(spark, odd):
    stocks, fish = feeding_likelihoods(*jobs._herring_inputs(spark, odd))
    catches = {}
    for row in fish.where("Pop_name is not null").collect():
        catches.setdefault(row["Pop_name"], []).append(row["sums"])
    found = {}
    for row in jobs.herring_stock_composition(spark, odd).collect():
        assert row["samples"] == len(catches[row["caught_pop"]])
        found.setdefault(row["caught_pop"], {})[row["stock_pop"]] = row["share"]
    assert set(found) == set(catches) and catches
    for name, shares in found.items():
        assert sorted(shares) == sorted(stocks) and sum(shares.values()) == pytest.approx(1)
        logs = np.array(catches[name])
        assert fit(logs, np.array([shares[s] for s in stocks])) >= highest_fit(logs, 3_000) - 0.001


def test_without_spawning_fish(spark, odd):
    calls, samples = jobs._herring_inputs(spark, odd)
    assert mixed_stocks.stock_composition(calls, samples.where("lower(Maturity) = 'feeding'")).count() == 0
