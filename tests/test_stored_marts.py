"""Stored marts: replaced on each run, opened by name, and built from uploads."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from adlake.operators import budget, rollups, star
from adlake.operators.staging import unified_from_raw
from adlake.plans import jobs
from adlake.sources.feeds import read_feeds
from tests.compare import assert_same_rows
from tests.conftest import data_root
from tests.fixtures import FACEBOOK_ROWS, feeds


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.001")


def test_marts_from_uploaded_files(spark, base):
    got = jobs.build_marts_from_uploads(spark, base)
    rows = jobs.load_csv_strict(spark, base).withColumn("spend", F.col("spend").cast("double"))
    want = rollups.agg_platform_day(rows.withColumn("conversion_value", F.col("conversion_value").cast("double")))
    assert want.count() > 0
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], want.columns)


def test_star_view_keeps_every_fact_row(spark):
    rows = [*FACEBOOK_ROWS, (None, *FACEBOOK_ROWS[0][1:]), (None, None, *FACEBOOK_ROWS[0][2:])]
    unified = unified_from_raw(feeds(spark, facebook=rows))
    fact = star.fct_ad_performance(unified)
    view = star.star_view(fact, star.dim_date(unified), star.dim_platform(unified), star.dim_campaign(unified))
    assert view.count() == fact.count() == 7
    assert view.where("platform is null or campaign_objective is null").count() == 0


def test_metric_availability_by_hand(spark):
    fact = star.fct_ad_performance(unified_from_raw(feeds(spark)), carry=("platform",))
    report = rollups.metric_availability(fact, ["reach", "conversion_value", "likes", "frequency"])
    found = {(r["platform"], r["metric"]): (r["rows"], r["non_null_rows"], r["populated"]) for r in report.collect()}
    assert found == {
        ("facebook", "reach"): (2, 2, True),
        ("facebook", "conversion_value"): (2, 0, False),
        ("facebook", "likes"): (2, 0, False),
        ("facebook", "frequency"): (2, 1, True),
        ("google", "reach"): (2, 0, False),
        ("google", "conversion_value"): (2, 2, True),
        ("google", "likes"): (2, 0, False),
        ("google", "frequency"): (2, 0, False),
        ("tiktok", "reach"): (1, 0, False),
        ("tiktok", "conversion_value"): (1, 0, False),
        ("tiktok", "likes"): (1, 1, True),
        ("tiktok", "frequency"): (1, 0, False),
    }


def test_budget_by_campaign_is_the_best_split(spark, base):
    unified = unified_from_raw(read_feeds(spark, base))
    rows = budget.budget_by_campaign(unified, min_share=0.2).collect()
    assert len(rows) == unified.select("platform", "campaign_id").distinct().count()
    active = [r for r in rows if r.spend is not None and r.spend > 0]
    assert all(r.new_spend == r.spend for r in rows if r not in active)
    total = sum(r.spend for r in active)
    assert abs(sum(r.new_spend for r in active) - total) < 1e-6 * total
    # One more unit of money yields the same everywhere above the minimum, and no more at the minimum.
    gain = {r: (r.conversions or 0) / 2 / (r.spend * r.new_spend) ** 0.5 for r in active}
    free = [g for r, g in gain.items() if r.new_spend > 0.2 * r.spend * (1 + 1e-9)]
    assert max(free) - min(free) < 1e-9 * max(free)
    assert all(r.new_spend >= 0.2 * r.spend * (1 - 1e-9) and g <= max(free) * (1 + 1e-9) for r, g in gain.items())
