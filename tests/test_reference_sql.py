"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from adlake.plans import jobs
from adlake.plans.sql import available, load_sql
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck

NAMES = available()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    got_df = getattr(jobs, name)(spark, base)
    con = duck(base)
    want = con.execute(load_sql(name))
    want_cols = [d[0] for d in want.description]
    want_rows = [tuple(r) for r in want.fetchall()]
    assert got_df.columns == want_cols, f"{got_df.columns} != {want_cols}"
    got_rows = [tuple(r) for r in got_df.collect()]
    assert_same_rows(got_rows, want_rows, want_cols)
