"""The star schema: the ad performance fact and its three dimensions.

The fact is one projection of the unified relation (no shuffle): surrogate keys,
pass-through measures and 17 row-level ratios.  The dimensions are derived from
the data: each is one aggregation, and hashing and classification run after
grouping, once per dimension row rather than once per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.functions import keys
from adlake.functions.calendar import calendar_columns
from adlake.functions.classify import campaign_objective, platform_attribute_columns
from adlake.functions.kpis import (
    KPIS,
    SOCIAL_ENGAGEMENTS_SQL,
    SOCIAL_RATE_AS_WRITTEN_SQL,
)
from adlake.functions.ratios import money_units, units_to_money

FACT_COLUMNS: tuple[str, ...] = (
    "ad_performance_key", "date_key", "platform_key", "campaign_key", "ad_group_id", "ad_group_name",
    "impressions", "clicks", "spend", "conversions", "conversion_value",
    "ctr", "cpc", "cpm", "cvr", "cpa", "roas", "aov", "revenue_per_click",
    "video_views", "cpv", "vtr", "hook_rate", "hold_rate",
    "video_watch_25_rate", "video_watch_50_rate", "video_watch_75_rate", "video_completion_rate",
    "reach", "frequency", "engagement_rate", "social_engagement_rate",
    "video_watch_25", "video_watch_50", "video_watch_75", "video_watch_100",
    "likes", "shares", "comments", "social_engagements", "quality_score", "search_impression_share",
)
# The metrics of the fact, from impressions through search_impression_share.
FACT_METRICS: tuple[str, ...] = FACT_COLUMNS[FACT_COLUMNS.index("impressions"):]

DIM_DATE_COLUMNS = (
    "date_key", "full_date", "year", "quarter", "month", "month_name",
    "week_of_year", "day_of_month", "day_of_week", "day_name", "is_weekend",
)
DIM_PLATFORM_COLUMNS = ("platform_key", "platform", "platform_category", "is_video_platform", "reports_revenue")
DIM_CAMPAIGN_COLUMNS = (
    "campaign_key", "platform_key", "platform", "campaign_id", "campaign_name", "campaign_objective",
    "ad_group_count", "first_active_date", "last_active_date", "total_spend", "total_conversions",
)


def fact_sql(as_written: bool = False, carry: tuple[str, ...] = ()) -> list[str]:
    """The fact's columns as SQL expressions over a unified relation.

    ``as_written`` reproduces the unparenthesized social engagement rate.
    ``carry`` names unified columns (such as ``platform``) to keep after them.
    """
    exprs = {
        "ad_performance_key": keys.surrogate_key_sql("platform", "ad_date", "campaign_id", "ad_group_id"),
        "date_key": keys.date_key_sql("ad_date"),
        "platform_key": keys.surrogate_key_sql("platform"),
        "campaign_key": keys.surrogate_key_sql("platform", "campaign_id"),
        "social_engagements": SOCIAL_ENGAGEMENTS_SQL,
        "social_engagement_rate": (
            SOCIAL_RATE_AS_WRITTEN_SQL
            if as_written
            else f"try_divide(CAST({SOCIAL_ENGAGEMENTS_SQL} AS DOUBLE), CAST(impressions AS DOUBLE))"
        ),
    }
    out = []
    for name in FACT_COLUMNS:
        e = exprs.get(name) or (KPIS[name].sql() if name in KPIS else f"`{name}`")
        out.append(f"{e} AS `{name}`")
    return out + [f"`{c}`" for c in carry]


def fct_ad_performance(unified: DataFrame, as_written: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per unified row: keys, measures and row-level ratios."""
    return unified.selectExpr(*fact_sql(as_written, carry))


def dim_date(unified: DataFrame, date_col: str = "ad_date") -> DataFrame:
    """One row per distinct date present (a NULL date gives one row of NULLs)."""
    return unified.select(F.col(date_col).alias("d")).distinct().select(*calendar_columns("d"))


def dim_platform(unified: DataFrame) -> DataFrame:
    """One row per platform present, with its key and attributes."""
    return (
        unified.select("platform")
        .distinct()
        .select(keys.platform_key().alias("platform_key"), F.col("platform"), *platform_attribute_columns())
    )


def dim_campaign(unified: DataFrame) -> DataFrame:
    """One row per (platform, campaign_id), a NULL id being one group.

    The name is the greatest reported name (binary, i.e. code-point order), and
    the objective is classified from that name.  Rows are first reduced per
    campaign, name and ad group by hash aggregation (names as keys), so the
    string maximum and the distinct count run on that small result only.
    """
    fine = unified.groupBy("platform", "campaign_id", "campaign_name", "ad_group_id").agg(
        F.min("ad_date").alias("first_active_date"),
        F.max("ad_date").alias("last_active_date"),
        F.sum(money_units("spend")).cast("long").alias("spend_units"),
        F.sum("conversions").cast("long").alias("total_conversions"),
    )
    grouped = fine.groupBy("platform", "campaign_id").agg(
        F.max("campaign_name").alias("campaign_name"),
        F.count_distinct("ad_group_id").cast("long").alias("ad_group_count"),
        F.min("first_active_date").alias("first_active_date"),
        F.max("last_active_date").alias("last_active_date"),
        units_to_money(F.sum("spend_units")).alias("total_spend"),
        F.sum("total_conversions").cast("long").alias("total_conversions"),
    )
    return grouped.select(
        keys.campaign_key().alias("campaign_key"),
        keys.platform_key().alias("platform_key"),
        "platform",
        "campaign_id",
        "campaign_name",
        campaign_objective("campaign_name").alias("campaign_objective"),
        "ad_group_count",
        "first_active_date",
        "last_active_date",
        "total_spend",
        "total_conversions",
    )


def campaign_history(unified_loaded: DataFrame) -> DataFrame:
    """Every name a campaign carried, with its objective and the days it was valid.

    A day's name is that of its latest load (the greatest name on a tie); a
    version is a run of days with one name, and lasts until the next one begins.
    """
    campaign = ["platform", "campaign_id"]
    complete = unified_loaded.dropna(subset=["campaign_id", "ad_date", "campaign_name"])
    per_name = complete.groupBy(*campaign, "ad_date", "campaign_name").agg(F.max("loaded_at").alias("loaded_at"))
    latest = F.max(F.struct("loaded_at", "campaign_name"))["campaign_name"]
    days = per_name.groupBy(*campaign, "ad_date").agg(latest.alias("campaign_name"))
    by_date = Window.partitionBy(*campaign).orderBy("ad_date")
    changed = ~F.col("campaign_name").eqNullSafe(F.lag("campaign_name").over(by_date))
    versions = days.withColumn("changed", changed).where("changed").withColumnRenamed("ad_date", "valid_from")
    by_start = Window.partitionBy(*campaign).orderBy("valid_from")
    following = F.lead("valid_from").over(by_start)
    return versions.select(
        *campaign,
        F.row_number().over(by_start).alias("version"),
        "campaign_name",
        campaign_objective("campaign_name").alias("campaign_objective"),
        "valid_from",
        F.date_sub(following, 1).alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def with_dimension(df: DataFrame, dim: DataFrame, key: str, columns: list[str], small: bool = False) -> DataFrame:
    """Many-to-one join adding dimension columns by key; rows without a match keep NULLs.

    ``small`` marks a dimension whose size is bounded by configuration (such as
    the platform dimension) and may be broadcast; other dimensions are left to
    the planner, which broadcasts them only when their measured size is below
    the threshold.
    """
    d = dim.select(key, *columns)
    return df.join(F.broadcast(d) if small else d, key, "left")


def star_view(fct: DataFrame, d_date: DataFrame, d_platform: DataFrame, d_campaign: DataFrame) -> DataFrame:
    """Every fact row with the attributes of all three dimensions."""
    out = with_dimension(fct, d_date, "date_key", [c for c in DIM_DATE_COLUMNS if c != "date_key"])
    out = with_dimension(out, d_platform, "platform_key", [c for c in DIM_PLATFORM_COLUMNS if c != "platform_key"], small=True)
    camp = [c for c in DIM_CAMPAIGN_COLUMNS if c not in ("campaign_key", "platform_key", "platform")]
    return with_dimension(out, d_campaign, "campaign_key", camp)


__all__ = [
    "FACT_COLUMNS", "FACT_METRICS", "fct_ad_performance", "dim_date", "dim_platform", "dim_campaign",
    "with_dimension", "star_view",
]
