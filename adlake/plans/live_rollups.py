"""Daily and campaign rollups that are kept current as loads arrive.

Every report row counts once, with its latest version.  A load is merged into the
table of current rows, and the rollups change by what the load's months hold now less
what they held before.  Rows and rollups of a merge become current together, by the
same small table; so a restart neither loses nor repeats a load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.frames import union_all
from adlake.functions.kpis import MONEY_MEASURES
from adlake.functions.ratios import money_units, safe_ratio, units_to_money
from adlake.operators.restatements import latest_per_grain
from adlake.plans.incremental import PARTITION_COLUMN, current_parts, merge_new_loads, with_month
from adlake.sources.feeds import GRAIN

MEASURES = ("impressions", "clicks", "spend", "conversions", "conversion_value")
ROLLUP_KEYS = ("rollup", "platform", "ad_date", "campaign_id")


def latest_measures(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Per key the latest load; of several rows loaded at once, each measure's greatest value."""
    others = [c for c in rows.columns if c not in keys and c != order_col]
    return latest_per_grain(rows.groupBy(*keys, order_col).agg(*(F.max(c).alias(c) for c in others)), tuple(keys), order_col)


def changes(rows: DataFrame, sign: int) -> DataFrame:
    """What the rows add to both rollups, or take from them: sums and counts of reported values."""
    values = [(m, money_units(m) if m in MONEY_MEASURES else F.col(m)) for m in MEASURES]
    sums = [(sign * F.coalesce(F.sum(value), F.lit(0))).cast("long").alias(m) for m, value in values]
    counts = [(sign * F.count(m)).cast("long").alias(f"n_{m}") for m in MEASURES]
    by_day = rows.where("ad_date is not null").groupBy("platform", "ad_date").agg(*sums, *counts)
    by_campaign = rows.groupBy("platform", "campaign_id").agg(*sums, *counts)
    return union_all([
        by_day.withColumn("rollup", F.lit("day")).withColumn("campaign_id", F.lit(None).cast("string")).select(*ROLLUP_KEYS, *by_day.columns[2:]),
        by_campaign.withColumn("rollup", F.lit("campaign")).withColumn("ad_date", F.lit(None).cast("date")).select(*ROLLUP_KEYS, *by_day.columns[2:]),
    ])


def refresh_rollups(spark: SparkSession, raw_feeds: dict[str, DataFrame], path: str, progress_path: str, period: str = "month") -> DataFrame:
    """Merges the loading periods with new rows, all at once, and returns both rollups."""

    def rollups_after(merge: int) -> str:
        return f"{path}/rollups/half={merge % 2}"

    def update(merge: int, before: DataFrame | None, now: DataFrame) -> None:
        parts = [changes(now, 1)] + ([changes(before, -1)] if before is not None else [])
        if merge > 1:
            parts.append(spark.read.parquet(rollups_after(merge - 1)).select(parts[0].columns))
        summed = union_all(parts).groupBy(*ROLLUP_KEYS).agg(*(F.sum(c).alias(c) for c in parts[0].columns[len(ROLLUP_KEYS):]))
        summed.write.mode("overwrite").parquet(rollups_after(merge))

    def to_stored(unified_loaded: DataFrame) -> DataFrame:
        return with_month(unified_loaded).select(*GRAIN, *MEASURES, "loaded_at", PARTITION_COLUMN)

    current = merge_new_loads(spark, raw_feeds, to_stored, f"{path}/rows", progress_path, period, together=True, pick=latest_measures, also=update)
    merges, _ = current_parts(spark, f"{path}/rows")
    sums = spark.read.parquet(rollups_after(merges)) if merges else changes(current, 1)
    known = {m: F.when(F.col(f"n_{m}") > 0, units_to_money(m) if m in MONEY_MEASURES else F.col(m)) for m in MEASURES}
    return sums.select(*ROLLUP_KEYS, *(value.alias(m) for m, value in known.items())).select(
        "*",
        safe_ratio("clicks", "impressions").alias("ctr"),
        safe_ratio("spend", "conversions").alias("cpa"),
        safe_ratio("conversion_value", "spend").alias("roas"),
    )
