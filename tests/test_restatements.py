"""Current-state and restatement reports against DuckDB on their tie-free parts."""

from __future__ import annotations

import os

import pytest

from adlake.plans import jobs
from adlake.plans.sql import _read
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck

UNIFIED = f"WITH unified AS ({_read('unified')})\n"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_restatements_keeps_latest_load_per_grain(spark, folder):
    base = os.path.join(data_root(), folder)
    got = jobs.merge_restatements(spark, base).select("platform", "ad_date", "campaign_id", "ad_group_id", "loaded_at")
    want = duck(base).execute(
        UNIFIED + "SELECT platform, ad_date, campaign_id, ad_group_id, max(loaded_at) FROM unified GROUP BY ALL"
    ).fetchall()
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want], got.columns)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restatement_report_versions_and_span(spark, folder):
    base = os.path.join(data_root(), folder)
    cols = ["platform", "ad_date", "campaign_id", "ad_group_id", "versions", "first_loaded_at", "last_loaded_at"]
    got = jobs.restatement_report(spark, base).select(*cols)
    want = duck(base).execute(
        UNIFIED
        + "SELECT platform, ad_date, campaign_id, ad_group_id, count(DISTINCT loaded_at), min(loaded_at), max(loaded_at) "
        "FROM unified GROUP BY ALL HAVING count(DISTINCT loaded_at) > 1"
    ).fetchall()
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want], cols)
