"""Merging fact rows shuffles what was reported, and derives the rest again."""

from __future__ import annotations

from adlake.operators.restatements import latest_per_grain
from adlake.operators.staging import unified_from_raw
from adlake.plans.incremental import fact_updates, latest_facts
from adlake.sources.feeds import GRAIN
from tests.fixtures import feeds


def test_latest_facts_equal_whole_rows_and_shuffle_only_reported_columns(spark):
    rows = fact_updates(unified_from_raw(feeds(spark), keep=("loaded_at",)))
    rows = rows.union(rows)
    latest = latest_facts(rows, GRAIN, "loaded_at")
    assert latest.columns == rows.columns
    whole = latest_per_grain(rows, GRAIN).select(*rows.columns)
    assert latest.count() > 0 and sorted(map(str, latest.collect())) == sorted(map(str, whole.collect()))
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert "md5" not in plan[plan.index("Aggregate"):]
