"""Incremental and streaming jobs end where the batch jobs end."""

from __future__ import annotations

import datetime as dt
import os
import pathlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adlake.operators import restatements, rollups, star
from adlake.operators.staging import unified_from_raw
from adlake.plans import incremental, jobs
from adlake.plans.folders import job_dir
from adlake.sources import csv_lines
from adlake.sources.feeds import FEEDS, read_feeds, read_table
from adlake.streaming import feeds as stream_feeds
from adlake.streaming import jobs as streaming
from tests.compare import assert_same_rows
from tests.conftest import data_root
from tests.fixtures import FACEBOOK_ROWS, feeds
from tests.test_csv_lines import CASES, HEADER, lines_df


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.001")


def rows(df):
    return [tuple(r) for r in df.collect()]


def split_by_load_quarter(spark, base, out):
    """Writes each feed as several files, one per quarter of loading, oldest first."""
    folders = {}
    for f in FEEDS:
        raw = spark.read.parquet(os.path.join(base, f"{f.table}.parquet"))
        quarters = sorted(r[0] for r in raw.select(F.date_trunc("quarter", "loaded_at")).distinct().collect())
        folder = os.path.join(out, f.table)
        for i, q in enumerate(quarters):
            part = raw.where(F.date_trunc("quarter", "loaded_at") == F.lit(q))
            part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"q{i:03d}"))
        folders[f.platform] = folder
    return folders


def test_incremental_fact_equals_fact_of_current_rows(spark, base, tmp_path):
    raw = read_feeds(spark, base)
    got = incremental.incremental_fact_upsert(spark, raw, str(tmp_path / "fact"), str(tmp_path / "progress"), "quarter")
    current = restatements.merge_restatements(unified_from_raw(raw, keep=("loaded_at",)))
    want = star.fct_ad_performance(current)
    assert got.count() == want.count()
    cols = ["ad_performance_key", "spend", "conversions", "impressions", "ctr"]
    assert_same_rows(rows(got.select(*cols)), rows(want.select(*cols)), cols)
    again = incremental.incremental_fact_upsert(spark, raw, str(tmp_path / "fact"), str(tmp_path / "progress"), "quarter")
    assert again.count() == want.count()


def test_a_feed_that_comes_late_is_merged(spark, base, tmp_path):
    raw = read_feeds(spark, base)
    paths = str(tmp_path / "fact"), str(tmp_path / "progress")
    last = raw["google"].agg(F.max("loaded_at")).first()[0]
    first = raw["google"].agg(F.min(F.date_trunc("quarter", "loaded_at"))).first()[0]
    early = raw | {"google": raw["google"].where(F.date_trunc("quarter", "loaded_at") != F.lit(first))}
    assert last > first
    before = incremental.incremental_fact_upsert(spark, early, *paths).count()
    want = star.fct_ad_performance(restatements.merge_restatements(unified_from_raw(raw, keep=("loaded_at",)))).count()
    assert before < want
    assert incremental.incremental_fact_upsert(spark, raw, *paths).count() == want


def test_streams_over_many_files_match_batch(spark, base, tmp_path):
    folders = split_by_load_quarter(spark, base, str(tmp_path / "in"))
    streams = stream_feeds.folder_streams(spark, folders, max_files=2)
    got = streaming.stream_platform_day_kpis(spark, streams, str(tmp_path / "pd"), str(tmp_path / "pd_ck"))
    want = rollups.agg_platform_day(unified_from_raw(read_feeds(spark, base)))
    assert_same_rows(rows(got), rows(want), got.columns)
    streams = stream_feeds.folder_streams(spark, folders, max_files=2)
    cur = streaming.stream_upsert_restatements(spark, streams, str(tmp_path / "cur"), str(tmp_path / "cur_ck"))
    batch = restatements.merge_restatements(unified_from_raw(read_feeds(spark, base), keep=("loaded_at",)))
    assert cur.count() == batch.count()
    key = ["platform", "ad_date", "campaign_id", "ad_group_id", "loaded_at"]
    assert_same_rows(rows(cur.select(*key)), rows(batch.select(*key)), key)
    # A restart with the same checkpoint finds nothing new and changes nothing.
    streams = stream_feeds.folder_streams(spark, folders, max_files=2)
    again = streaming.stream_upsert_restatements(spark, streams, str(tmp_path / "cur"), str(tmp_path / "cur_ck"))
    assert again.count() == batch.count()


def test_stream_counts_match_batch(spark, base, tmp_path):
    streams = stream_feeds.table_streams(spark, base)
    got = streaming.stream_campaign_spend(spark, streams, str(tmp_path / "c"), str(tmp_path / "c_ck"))
    u = unified_from_raw(read_feeds(spark, base), keep=("loaded_at",))
    want = u.groupBy("platform", "campaign_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("spend").cast("decimal(18,4)")).cast("double").alias("spend"),
        F.sum("conversions").alias("conversions"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    assert_same_rows(rows(got), rows(want), got.columns)


def test_stream_landing_matches_batch_landing(spark, base, tmp_path):
    lines = read_table(spark, base, "feed_lines")
    stream = stream_feeds.table_stream(spark, base, "feed_lines")
    got = streaming.stream_land_feed_files(spark, stream, str(tmp_path / "land"), str(tmp_path / "land_ck"))
    want = None
    for f in FEEDS:
        part = streaming._common_form(csv_lines.land_feed_csv(lines, f), f)
        want = part if want is None else want.unionByName(part)
    assert_same_rows(rows(got), rows(want), got.columns)


def test_plans_stay_on_the_jvm_and_avoid_needless_shuffles(spark, base):
    u = unified_from_raw(read_feeds(spark, base))
    fact_plan = star.fct_ad_performance(u)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in fact_plan
    for df in (rollups.agg_campaign(u), rollups.agg_platform_day(u), star.dim_campaign(u)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    campaign_plan = rollups.agg_campaign(u)._jdf.queryExecution().executedPlan().toString()
    # The spend total is a scalar subquery over partial sums, not a window over all campaigns.
    assert "Window" not in campaign_plan and "Subquery" in campaign_plan


def test_stream_landing_restart_lands_nothing_twice(spark, base, tmp_path):
    root, ckpt = str(tmp_path / "land"), str(tmp_path / "land_ck")
    first = streaming.stream_land_feed_files(spark, stream_feeds.table_stream(spark, base, "feed_lines"), root, ckpt)
    n = first.count()
    again = streaming.stream_land_feed_files(spark, stream_feeds.table_stream(spark, base, "feed_lines"), root, ckpt)
    assert again.count() == n
    assert again.select("file_name", "line_no").distinct().count() == n


def test_late_lines_change_the_verdict_on_their_file(spark, tmp_path):
    """Made-up uploads whose lines arrive in three batches; the last one holds a bad line and a missing header."""
    lines = lines_df(spark, {name: text for name, text in CASES.items() if name.endswith(("good.csv", "na.csv", "quotedtoken.csv"))})
    good = "2024-01-05,1,x,11,y,10,1,2.50,0,5,0.1,8,1.2"
    slow = lines_df(spark, {"facebook/d/slow.csv": [HEADER, good, good, good.replace("2.50", "N/A")], "facebook/d/late.csv": [HEADER, good]})
    every = lines.unionByName(slow)
    late_header = (F.col("file_name") == "facebook/d/late.csv") & (F.col("line_no") == 1)
    batch = F.when(late_header | (F.col("line_no") == 4), 2).when(F.col("line_no") == 3, 1).otherwise(0)
    every = every.withColumn("batch", batch)
    folder, root, ckpt = str(tmp_path / "in"), str(tmp_path / "land"), str(tmp_path / "ck")
    landed = []
    for number in range(3):
        every.where(F.col("batch") == number).drop("batch").coalesce(1).write.mode("append").parquet(folder)
        stream = stream_feeds.file_stream(spark, folder, lines.schema)
        got = streaming.stream_land_feed_files(spark, stream, root, ckpt)
        landed.append({(r.file_name, r.line_no) for r in got.collect()})
    assert ("facebook/d/slow.csv", 3) in landed[1] and ("facebook/d/late.csv", 2) not in landed[1]
    want = csv_lines.land_feed_csv(every.drop("batch"), FEEDS[0])
    assert landed[2] == {(r.file_name, r.line_no) for r in want.collect()}
    assert ("facebook/d/late.csv", 2) in landed[2] and not any(name.endswith("slow.csv") for name, _ in landed[2])


def test_no_load_is_lost_in_another_time_zone(spark, tmp_path):
    """Made-up rows loaded in the first and last hours of a period."""
    times = [dt.datetime(2024, 1, 1, 0, 30), dt.datetime(2024, 3, 31, 23, 30), dt.datetime(2024, 4, 1, 0, 0)]
    rows = [(dt.date(2024, 1, 1 + i), *FACEBOOK_ROWS[0][1:-1], at) for i, at in enumerate(times)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            raw = feeds(spark, facebook=rows, google=[], tiktok=[])
            for period in ("quarter", "day"):
                path = tmp_path / name / period
                got = incremental.incremental_fact_upsert(spark, raw, str(path / "fact"), str(path / "progress"), period)
                assert got.count() == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_merge_that_stopped_half_way_loses_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    row = "id int, value string, loaded_at int, ad_month string"
    incremental.merge_latest(spark, spark.createDataFrame([(1, "a", 1, "m1"), (2, "b", 1, "m2")], row), path, ["id"])
    # Files of a merge that never named its version as current.
    spark.createDataFrame([(9, "lost", 9)], "id int, value string, loaded_at int").write.parquet(f"{path}/data/ad_month=m1/slot=1")
    assert {r.value for r in incremental.read_merged(spark, path).collect()} == {"a", "b"}
    for _ in range(2):  # a replayed batch changes nothing
        incremental.merge_latest(spark, spark.createDataFrame([(1, "new", 2, "m1"), (3, "old", 0, "m1")], row), path, ["id"])
        assert {(r.id, r.value) for r in incremental.read_merged(spark, path).collect()} == {(1, "new"), (2, "b"), (3, "old")}


def stored_bytes(folder) -> int:
    return sum(path.stat().st_size for path in folder.rglob("*.parquet"))


def test_merging_again_writes_nothing_and_old_versions_go(spark, tmp_path):
    """Made-up loads of the same rows, each a day later with other spend."""
    sizes = []
    for day in range(4):
        later = [(*row[:7], Decimal(day), *row[8:-1], row[-1] + dt.timedelta(days=day)) for row in FACEBOOK_ROWS]
        for f in FEEDS:
            feeds(spark, facebook=later)[f.platform].coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / f"{f.table}.parquet"))
        run = jobs.merge_restatements(spark, str(tmp_path / "in"))
        assert {r.spend for r in run.where("platform = 'facebook'").collect()} == {float(day)}
        folder = pathlib.Path(job_dir(spark, "current", str(tmp_path / "in")), "0", "ads_current")
        sizes.append(stored_bytes(folder))
        jobs.merge_restatements(spark, str(tmp_path / "in"))
        assert stored_bytes(folder) == sizes[-1]
    assert max(sizes) < 2.5 * sizes[0]


def test_ids_with_dashes_stay_apart(spark, tmp_path):
    """Made-up rows whose ids, joined by dashes, are the same."""
    row = FACEBOOK_ROWS[0]
    odd = [(row[0], campaign, row[2], group, *row[4:]) for campaign, group in (("a-b", "c"), ("a", "b-c"))]
    got = incremental.incremental_fact_upsert(spark, feeds(spark, facebook=odd, google=[], tiktok=[]), str(tmp_path / "f"), str(tmp_path / "p"))
    assert {r.ad_group_id for r in got.collect()} == {"c", "b-c"}


def test_feeds_without_rows_give_empty_tables_and_later_rows_are_merged(spark, tmp_path):
    names = ("merge_restatements", "incremental_fact_upsert", "stream_campaign_spend", "stream_upsert_restatements", "stream_land_feed_files")
    for f in FEEDS:
        feeds(spark, [], [], [])[f.platform].coalesce(1).write.parquet(str(tmp_path / f"{f.table}.parquet"))
    header_only = lines_df(spark, {"facebook/d/some.csv": [HEADER, "2024-01-05,1,x,11,y,10,1,2.50,0,5,0.1,8,1.2"]})
    header_only.limit(0).coalesce(1).write.parquet(str(tmp_path / "feed_lines.parquet"))
    empty = {name: getattr(jobs, name)(spark, str(tmp_path)) for name in names}
    assert all(df.count() == 0 for df in empty.values())
    for f in FEEDS:
        feeds(spark)[f.platform].coalesce(1).write.mode("append").parquet(str(tmp_path / f"{f.table}.parquet"))
    header_only.coalesce(1).write.mode("append").parquet(str(tmp_path / "feed_lines.parquet"))
    for name, df in empty.items():
        later = getattr(jobs, name)(spark, str(tmp_path))
        assert later.columns == df.columns and [t for _, t in later.dtypes] == [t for _, t in df.dtypes]
        assert later.count() == {"stream_campaign_spend": 4, "stream_land_feed_files": 1}.get(name, 5)


STREAMS = ("stream_platform_day_kpis", "stream_campaign_spend", "stream_check_counts", "stream_upsert_restatements", "stream_land_feed_files")


def test_streams_read_tables_of_part_files_and_resume(spark, base, tmp_path):
    folder = str(tmp_path / "parts")
    for table in [*(f.table for f in FEEDS), "feed_lines"]:
        read_table(spark, base, table).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    for name in STREAMS:
        run = getattr(jobs, name)
        whole, parts = run(spark, base), run(spark, folder)
        key = [c for c in whole.columns if c in ("platform", "ad_date", "campaign_id", "ad_group_id", "load_date", "file_name", "line_no", "rows")]
        assert_same_rows(rows(parts.select(*key)), rows(whole.select(*key)), key)
    # More input is added to what was read before; replaced input starts afresh.
    before = jobs.stream_check_counts(spark, folder).agg(F.sum("rows")).first()[0]
    tiktok = read_table(spark, base, "raw_tiktok_ads")
    tiktok.limit(10).write.mode("append").parquet(f"{folder}/raw_tiktok_ads.parquet")
    assert jobs.stream_check_counts(spark, folder).agg(F.sum("rows")).first()[0] == before + 10
    tiktok.limit(10).write.mode("overwrite").parquet(f"{folder}/raw_tiktok_ads.parquet")
    assert jobs.stream_check_counts(spark, folder).agg(F.sum("rows")).first()[0] == before - tiktok.count() + 10


def test_stream_check_counts_by_hand(spark, tmp_path):
    """Made-up rows: one sound, one with a NULL key and more clicks than impressions, one refund a day later."""
    first = FACEBOOK_ROWS[0]
    odd = (first[0], None, *first[2:5], 10, 50, *first[7:])
    refund = (*first[:7], Decimal("-1.00"), *first[8:-1], first[-1] + dt.timedelta(days=1))
    for f in FEEDS:
        raw = feeds(spark, facebook=[first, odd, refund], google=[], tiktok=[])[f.platform]
        raw.coalesce(1).write.parquet(str(tmp_path / f"{f.table}.parquet"))
    got = jobs.stream_check_counts(spark, str(tmp_path)).collect()
    day = first[-1].date()
    assert {tuple(r) for r in got} == {("facebook", day, 2, 1, 1), ("facebook", day + dt.timedelta(days=1), 1, 0, 1)}
