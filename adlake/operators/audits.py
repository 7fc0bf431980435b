"""Audits of the landed feeds: deliveries, arrival lag, names, ids and funnels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.functions.classify import campaign_objective
from adlake.functions.frames import union_all
from adlake.functions.ratios import safe_ratio
from adlake.sources.feeds import FEEDS_BY_PLATFORM


def raw_feed_not_null_violations(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts of the date, campaign id and ad-group id of each landed feed."""
    parts = []
    for platform, raw in raw_feeds.items():
        spec = FEEDS_BY_PLATFORM[platform]
        cols = ["date", "campaign_id", spec.ad_group_id_column]
        counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.select(
                F.lit(platform).alias("feed"),
                F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows")) for c in cols])),
            )
        )
    return union_all(parts)


def duplicate_deliveries(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Groups of rows identical in every column (NULL equal to NULL), per feed."""
    parts = []
    for platform, raw in raw_feeds.items():
        spec = FEEDS_BY_PLATFORM[platform]
        dup = raw.groupBy(*raw.columns).count().where(F.col("count") > 1)
        parts.append(
            dup.select(
                F.lit(platform).alias("feed"),
                F.col("date"),
                F.col("campaign_id"),
                F.col(spec.ad_group_id_column).alias("ad_group_id"),
                F.col("loaded_at"),
                F.col("count").cast("long").alias("copies"),
            )
        )
    return union_all(parts)


def late_arrival_profile(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts per platform and days between reporting day and load day."""
    parts = [
        raw.where(F.col("date").isNotNull()).select(
            F.lit(platform).alias("platform"),
            F.datediff(F.to_date("loaded_at"), F.col("date")).cast("int").alias("lag_days"),
        )
        for platform, raw in raw_feeds.items()
    ]
    return union_all(parts).groupBy("platform", "lag_days").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def campaign_rename_audit(unified: DataFrame) -> DataFrame:
    """Campaigns reported under several exact names, and whether the objective changes.

    Names are first deduplicated per campaign (partial aggregation keeps this
    small even for a campaign that holds a large share of all rows), then
    classified once each.
    """
    names = (
        unified.where(F.col("campaign_id").isNotNull() & F.col("campaign_name").isNotNull())
        .select("platform", "campaign_id", "campaign_name")
        .distinct()
        .withColumn("objective", campaign_objective("campaign_name"))
    )
    per_campaign = names.groupBy("platform", "campaign_id").agg(
        F.count(F.lit(1)).cast("long").alias("name_count"),
        F.max("campaign_name").alias("chosen_name"),
        F.count_distinct("objective").cast("long").alias("objective_count"),
    )
    return per_campaign.where(F.col("name_count") > 1).select(
        "platform",
        "campaign_id",
        "name_count",
        "chosen_name",
        campaign_objective("chosen_name").alias("chosen_objective"),
        "objective_count",
    )


def cross_platform_campaign_ids(unified: DataFrame) -> DataFrame:
    """Campaign ids reported by two or more platforms."""
    return (
        unified.where(F.col("campaign_id").isNotNull())
        .select("campaign_id", "platform")
        .distinct()
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).cast("long").alias("platform_count"))
        .where(F.col("platform_count") >= 2)
    )


def video_funnel_by_campaign(raw_video_feed: DataFrame) -> DataFrame:
    """Views and quartile sums per campaign, with each quartile's share of views."""
    stages = ["video_views", "video_watch_25", "video_watch_50", "video_watch_75", "video_watch_100"]
    sums = raw_video_feed.groupBy("campaign_id").agg(*[F.sum(s).cast("long").alias(s) for s in stages])
    return sums.select(
        "campaign_id",
        *stages,
        *[safe_ratio(s, "video_views").alias(f"rate_{s.rsplit('_', 1)[1]}") for s in stages[1:]],
    )


def load_row_counts(feeds: Mapping[str, DataFrame], expected: Mapping[str, int]) -> DataFrame:
    """Rows loaded per feed against the expected counts (a feed missing on either side shows NULL).

    The counts come from one aggregation over the tagged union of the feeds.
    """
    spark = next(iter(feeds.values())).sparkSession
    tagged = union_all([df.select(F.lit(name).alias("feed")) for name, df in feeds.items()])
    loaded = tagged.groupBy("feed").agg(F.count(F.lit(1)).cast("long").alias("loaded_rows"))
    wanted = spark.createDataFrame([(k, int(v)) for k, v in expected.items()], "feed string, expected_rows bigint")
    both = loaded.join(wanted, "feed", "full_outer")
    return both.select(
        "feed", "loaded_rows", "expected_rows", F.coalesce(F.col("loaded_rows") == F.col("expected_rows"), F.lit(False)).alias("matches")
    )
