"""Golden values on five hand-computed report rows."""

from __future__ import annotations

import pytest

from adlake.operators import rollups, star
from adlake.operators.staging import unified_from_raw
from tests.fixtures import feeds


@pytest.fixture(scope="module")
def unified(spark):
    return unified_from_raw(feeds(spark))


def fact_row(unified, ad_group_id, as_written=False):
    rows = star.fct_ad_performance(unified, as_written=as_written).where(f"ad_group_id = '{ad_group_id}'").collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_facebook_row_ratios(unified):
    r = fact_row(unified, "fs_1")
    assert r["ctr"] == pytest.approx(0.05) and r["cpc"] == pytest.approx(0.5) and r["cpm"] == pytest.approx(25)
    assert r["cvr"] == pytest.approx(0.1) and r["cpa"] == pytest.approx(5)
    assert r["cpv"] == pytest.approx(0.0625) and r["vtr"] == pytest.approx(0.4)
    assert r["roas"] is None and r["hook_rate"] is None
    assert r["social_engagement_rate"] == 0


def test_zero_row_has_null_ratios(unified):
    r = fact_row(unified, "fs_2")
    for k in star.FACT_COLUMNS:
        if k in ("ctr", "cpc", "cpm", "cvr", "cpa", "roas", "aov", "revenue_per_click", "cpv", "vtr", "hook_rate",
                 "hold_rate", "video_watch_25_rate", "video_watch_50_rate", "video_watch_75_rate",
                 "video_completion_rate", "social_engagement_rate"):
            assert r[k] is None, k
    assert r["social_engagements"] == 0


def test_google_rows_and_keys(unified):
    r = fact_row(unified, "ga_1")
    assert r["roas"] == pytest.approx(8) and r["aov"] == pytest.approx(40) and r["revenue_per_click"] == pytest.approx(4)
    assert r["cpv"] is None
    assert r["platform_key"] == "c822c1b63853ed273b89687ac505f9fa"
    assert r["campaign_key"] == "5416e632595b0810a7a58518e437f540"
    assert r["ad_performance_key"] == "47d932ef87aa8ae09b4115c74fdcba8d"
    r2 = fact_row(unified, "ga_2")
    assert r2["roas"] == 0 and r2["cvr"] == 0 and r2["cpa"] is None and r2["aov"] is None


def test_tiktok_video_and_social(unified):
    r = fact_row(unified, "ta_1")
    assert r["hook_rate"] == pytest.approx(0.4) and r["hold_rate"] == pytest.approx(0.25)
    assert [r["video_watch_25_rate"], r["video_watch_50_rate"], r["video_watch_75_rate"]] == pytest.approx([0.8, 0.6, 0.4])
    assert r["video_completion_rate"] == pytest.approx(0.2)
    assert r["social_engagements"] == 500 and r["social_engagement_rate"] == pytest.approx(0.05)
    assert fact_row(unified, "ta_1", as_written=True)["social_engagement_rate"] == pytest.approx(450.005)


def test_dim_date(unified):
    rows = {r["date_key"]: r for r in star.dim_date(unified).collect()}
    sat, mon = rows[20240302], rows[20240304]
    assert (sat["day_name"], sat["day_of_week"], sat["week_of_year"], sat["is_weekend"]) == ("Sat", 6, 9, True)
    assert (mon["day_name"], mon["day_of_week"], mon["week_of_year"], mon["is_weekend"]) == ("Mon", 1, 10, False)


def test_dim_campaign_objectives(unified):
    rows = {r["campaign_id"]: r for r in star.dim_campaign(unified).collect()}
    assert rows["f_1"]["campaign_objective"] == "Engagement"
    assert rows["f_2"]["campaign_objective"] == "Other"
    assert rows["g_1"]["campaign_objective"] == "Awareness" and rows["g_1"]["ad_group_count"] == 2
    assert rows["t_1"]["campaign_objective"] == "Conversion"


def test_agg_platform_google(unified):
    g = [r for r in rollups.agg_platform(unified).collect() if r["platform"] == "google"][0]
    assert g["ctr"] == pytest.approx(0.02) and g["cpa"] == pytest.approx(15)
    assert g["roas"] == pytest.approx(400 / 150) and g["spend_pct_of_total"] == pytest.approx(0.5)


def test_agg_platform_day_shares(unified):
    rows = {(r["platform"], r["date_key"]): r["spend_pct_of_day"] for r in rollups.agg_platform_day(unified).collect()}
    assert rows[("facebook", 20240302)] == pytest.approx(0.125)
    assert rows[("google", 20240302)] == pytest.approx(0.25)
    assert rows[("tiktok", 20240302)] == pytest.approx(0.625)
    assert rows[("facebook", 20240304)] == 0 and rows[("google", 20240304)] == pytest.approx(1)
    assert ("tiktok", 20240304) not in rows


def test_agg_overall(unified):
    r = rollups.agg_overall(unified).collect()[0]
    assert (r["total_spend"], r["total_conversions"], r["total_impressions"], r["total_clicks"]) == (300, 20, 21000, 450)
    assert r["total_revenue"] == 400 and r["blended_cpa"] == pytest.approx(15)
    assert r["google_roas"] == pytest.approx(400 / 150) and r["blended_roas"] == pytest.approx(400 / 300)


def test_calendar_edges(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2024, 12, 30),)], "ad_date date")
    rows = {r["full_date"]: r for r in star.dim_date(df).collect()}
    assert (rows[dt.date(2021, 1, 1)]["year"], rows[dt.date(2021, 1, 1)]["week_of_year"]) == (2021, 53)
    assert (rows[dt.date(2024, 12, 30)]["year"], rows[dt.date(2024, 12, 30)]["week_of_year"]) == (2024, 1)


def test_renamed_campaign_takes_greatest_name(spark):
    from tests.fixtures import FACEBOOK_ROWS

    a = list(FACEBOOK_ROWS[0])
    b = list(FACEBOOK_ROWS[0])
    a[2], b[2] = "Zeta", "alpha"
    b[0] = b[0].replace(day=3)
    for order in ([a, b], [b, a]):
        u = unified_from_raw(feeds(spark, facebook=[tuple(x) for x in order]))
        row = [r for r in star.dim_campaign(u).collect() if r["platform"] == "facebook"][0]
        assert row["campaign_name"] == "alpha"


def test_zero_spend_day_share_is_null(spark):
    from tests.fixtures import FACEBOOK_ROWS

    u = unified_from_raw(feeds(spark, facebook=[FACEBOOK_ROWS[1]], google=[], tiktok=[]))
    rows = rollups.agg_platform_day(u).collect()
    assert len(rows) == 1 and rows[0]["spend_pct_of_day"] is None


def test_empty_feeds_give_one_null_overall_row(spark):
    u = unified_from_raw(feeds(spark, facebook=[], google=[], tiktok=[]))
    rows = rollups.agg_overall(u).collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])
    assert rollups.agg_platform(u).count() == 0 and rollups.agg_campaign(u).count() == 0
