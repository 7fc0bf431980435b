"""Response fit and budget reallocation against direct computations."""

from __future__ import annotations

import os

import numpy as np
import pytest

from adlake.operators import budget
from adlake.operators.staging import unified_from_raw
from adlake.sources.feeds import read_feeds
from tests.conftest import data_root


@pytest.fixture(scope="module")
def unified(spark):
    return unified_from_raw(read_feeds(spark, os.path.join(data_root(), "sf0.001")))


def test_fit_matches_numpy(unified):
    points = budget.daily_platform_points(unified).collect()
    fit = {r["platform"]: r for r in budget.spend_response_fit(unified).collect()}
    for platform, r in fit.items():
        pts = [(p["spend"], p["conversions"]) for p in points if p["platform"] == platform and p["spend"] and p["conversions"] and p["spend"] > 0 and p["conversions"] > 0]
        x = np.log([p[0] for p in pts])
        y = np.log([float(p[1]) for p in pts])
        beta, log_alpha = np.polyfit(x, y, 1)
        assert r["fit_days"] == len(pts)
        assert r["beta"] == pytest.approx(beta, rel=1e-6)
        assert r["alpha"] == pytest.approx(np.exp(log_alpha), rel=1e-6)
        assert r["r2"] == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2, rel=1e-6)


def test_reallocation_matches_greedy_loop(spark):
    # Made-up concave response curves (beta < 1) for three platforms.
    params = [("facebook", 0.9, 0.8, 600.0), ("google", 0.5, 0.95, 450.0), ("tiktok", 2.0, 0.6, 900.0)]
    fit = spark.createDataFrame(params, "platform string, alpha double, beta double, mean_daily_spend double")
    steps = 50
    got = {r["platform"]: r["recommended_daily_spend"] for r in budget.budget_reallocation(fit, steps=steps).collect()}
    cap = sum(p[3] for p in params)
    step = cap / steps
    alloc = {p[0]: 0 for p in params}
    for _ in range(steps):
        def gain(p):
            k = alloc[p[0]]
            return p[1] * ((k + 1) * step) ** p[2] - p[1] * (k * step) ** p[2]
        best = max(params, key=gain)
        alloc[best[0]] += 1
    for platform, k in alloc.items():
        assert got[platform] == pytest.approx(k * step, rel=1e-9)
    assert sum(got.values()) == pytest.approx(cap, rel=1e-9)
