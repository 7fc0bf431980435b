"""Rollups: sum-over-sum KPIs at any grain of the star.

Every rollup aggregates before it joins or classifies: measures are summed per
group (Spark does this map-side first, so a hot key never lands whole in one
task), and only the small aggregated result is hashed, classified or joined.
Money is summed exactly in 1/10000 units (see ``adlake.functions.ratios``) so
that results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.functions import keys
from adlake.functions.classify import campaign_objective, platform_attribute_columns
from adlake.functions.frames import dealt_by_key, union_all
from adlake.functions.kpis import (
    CORE_KPIS,
    CORE_SUMS,
    DAILY_KPIS,
    MONEY_MEASURES,
    PLATFORM_KPIS,
    STANDARD_SUMS,
    kpi_columns,
    needed_measures,
    social_engagements,
)
from adlake.functions.ratios import money_units, safe_ratio, units_to_money

# ---------------------------------------------------------------- building blocks


def with_social(unified: DataFrame) -> DataFrame:
    """Adds social_engagements (likes + shares + comments, NULL as 0)."""
    if "social_engagements" in unified.columns:
        return unified
    return unified.withColumn("social_engagements", social_engagements())


def unit_sums(measures: Sequence[str]) -> list[Column]:
    """Group sums as bigints; money in exact 1/10000 units."""
    return [
        (F.sum(money_units(m)) if m in MONEY_MEASURES else F.sum(F.col(m))).cast("long").alias(m) for m in measures
    ]


def resum(measures: Sequence[str]) -> list[Column]:
    """Re-aggregates unit sums (for a coarser grain)."""
    return [F.sum(F.col(m)).cast("long").alias(m) for m in measures]


def from_units(measures: Sequence[str]) -> list[Column]:
    """Unit sums back to output types: money as double, counts as bigint."""
    return [(units_to_money(m) if m in MONEY_MEASURES else F.col(m)).alias(m) for m in measures]


DAILY_SUM_KEYS = ("platform", "ad_date", "campaign_id", "campaign_name", "ad_group_id")


def daily_sums(unified: DataFrame) -> DataFrame:
    """The measures per platform, day, campaign, name and ad group.

    The columns keep their names and meaning, so every rollup and dimension can
    be built from this table instead of the feeds, with the same result.
    """
    measures = needed_measures(STANDARD_SUMS, DAILY_KPIS)
    rows = dealt_by_key(with_social(unified), DAILY_SUM_KEYS, unified.count())  # an ad group has about one row a day
    sums = rows.groupBy(*DAILY_SUM_KEYS).agg(*unit_sums(measures))
    return sums.select(*DAILY_SUM_KEYS, *from_units(measures))


def finish(df: DataFrame, leading: Sequence[Column | str], sums: Sequence[str], kpis: Sequence[str], measures: Sequence[str], trailing: Sequence[Column | str] = ()) -> DataFrame:
    """Converts unit sums and derives the KPIs; output is leading, sums, kpis, trailing."""
    converted = df.select(*[c for c in df.columns if c not in measures], *from_units(measures))
    return converted.select(*leading, *sums, *kpi_columns(kpis), *trailing)


def kpi_rollup(
    df: DataFrame,
    by: Sequence[Column | str],
    sums: Sequence[str] = CORE_SUMS,
    kpis: Sequence[str] = CORE_KPIS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Sums and sum-over-sum KPIs per group; output is by, extra, sums, kpis.

    ``by`` may hold expressions (such as a week start); ``extra`` holds further
    aggregates (such as a distinct count) to carry after the grouping columns.
    """
    measures = needed_measures(sums, kpis)
    grouped = df.groupBy(*by).agg(*unit_sums(measures), *extra)
    lead = [c for c in grouped.columns if c not in measures]
    return finish(grouped, lead, sums, kpis, measures)


def share_of_total(df: DataFrame, measure: str, name: str, bounded: bool = False) -> Column:
    """measure / sum of measure over all rows of df; NULL if that sum is 0 or NULL.

    For a result whose row count is bounded by configuration (platforms,
    objectives) a global window is cheapest.  Otherwise the total is a scalar
    subquery: Spark computes it once and uses it as a literal, so no single
    task ever holds all rows and no join is needed.
    """
    if bounded:
        total = F.sum(F.col(measure)).over(Window.partitionBy())
    else:
        total = df.select(F.sum(F.col(measure)).alias("t")).scalar()
    return safe_ratio(F.col(measure), total).alias(name)


def share_within(measure: str, by: Sequence[str], name: str) -> Column:
    """measure / sum of measure within the partition ``by``."""
    return safe_ratio(F.col(measure), F.sum(F.col(measure)).over(Window.partitionBy(*by))).alias(name)


# ---------------------------------------------------------------- the five marts


def agg_overall(unified: DataFrame) -> DataFrame:
    """One row of headline totals; empty input gives one row of NULLs.

    blended_roas divides revenue (only reported by google) by every platform's
    spend; google_roas uses google's spend only, other platforms counting as 0.
    """
    is_google = F.col("platform") == F.lit("google")
    g = unified.agg(
        *unit_sums(["spend", "conversions", "impressions", "clicks", "conversion_value"]),
        F.sum(F.when(is_google, money_units("conversion_value")).otherwise(F.lit(0))).cast("long").alias("g_value"),
        F.sum(F.when(is_google, money_units("spend")).otherwise(F.lit(0))).cast("long").alias("g_spend"),
    )
    return g.select(
        units_to_money("spend").alias("total_spend"),
        F.col("conversions").alias("total_conversions"),
        F.col("impressions").alias("total_impressions"),
        F.col("clicks").alias("total_clicks"),
        units_to_money("conversion_value").alias("total_revenue"),
        safe_ratio(units_to_money("spend"), "conversions").alias("blended_cpa"),
        safe_ratio("clicks", "impressions").alias("blended_ctr"),
        safe_ratio(units_to_money("spend"), "clicks").alias("blended_cpc"),
        safe_ratio("g_value", "g_spend").alias("google_roas"),
        safe_ratio("conversion_value", "spend").alias("blended_roas"),
    )


PLATFORM_OUT_SUMS = ("impressions", "clicks", "spend", "conversions", "conversion_value", "video_views", "social_engagements")


def agg_platform(unified: DataFrame) -> DataFrame:
    """Full-period KPIs per platform with its share of total spend."""
    measures = needed_measures(STANDARD_SUMS, PLATFORM_KPIS)
    grouped = with_social(unified).groupBy("platform").agg(*unit_sums(measures))
    share = share_of_total(grouped, "spend", "spend_pct_of_total", bounded=True)
    return finish(
        grouped.withColumn("spend_pct_of_total", share),
        [keys.platform_key().alias("platform_key"), "platform", *platform_attribute_columns()],
        PLATFORM_OUT_SUMS,
        PLATFORM_KPIS,
        measures,
        ["spend_pct_of_total"],
    )


PLATFORM_DAY_MEASURES = tuple(needed_measures(STANDARD_SUMS, DAILY_KPIS))


def platform_day_sums(unified: DataFrame) -> DataFrame:
    """Unit sums per platform and non-NULL day (the state a stream keeps)."""
    dated = with_social(unified).where(F.col("ad_date").isNotNull())
    return dated.groupBy("platform", "ad_date").agg(*unit_sums(PLATFORM_DAY_MEASURES))


def platform_day_from_sums(sums: DataFrame) -> DataFrame:
    """agg_platform_day from per platform-day unit sums."""
    share = share_within("spend", ["ad_date"], "spend_pct_of_day")
    return finish(
        sums.withColumn("spend_pct_of_day", share),
        [keys.platform_key().alias("platform_key"), keys.date_key("ad_date").alias("date_key"), "platform", "ad_date"],
        PLATFORM_OUT_SUMS,
        DAILY_KPIS,
        PLATFORM_DAY_MEASURES,
        ["spend_pct_of_day"],
    )


def agg_platform_day(unified: DataFrame) -> DataFrame:
    """Daily KPIs per platform with the platform's share of that day's spend."""
    return platform_day_from_sums(platform_day_sums(unified))


CAMPAIGN_KPIS = DAILY_KPIS


def campaign_rollup(unified: DataFrame, measures: Sequence[str], with_ad_groups: bool = False) -> DataFrame:
    """Unit sums per (platform, campaign_id) with the greatest name and objective.

    Hash aggregation cannot keep a string maximum in its buffer, so the rows
    are first summed per campaign and name (and ad group) with the name as a
    grouping key; only that much smaller result is then reduced per campaign.
    """
    fine_keys = ["platform", "campaign_id", "campaign_name"] + (["ad_group_id"] if with_ad_groups else [])
    fine = unified.groupBy(*fine_keys).agg(*unit_sums(measures))
    extra = [F.max("campaign_name").alias("campaign_name")]
    if with_ad_groups:
        extra.append(F.count_distinct("ad_group_id").cast("long").alias("ad_group_count"))
    grouped = fine.groupBy("platform", "campaign_id").agg(*extra, *resum(measures))
    return grouped.withColumn("campaign_objective", campaign_objective("campaign_name"))


def total_spend_units(unified: DataFrame) -> Column:
    """All rows' spend in exact units, as a scalar subquery over the spend column."""
    return unified.select(F.sum(money_units("spend")).alias("t")).scalar()


def agg_campaign(unified: DataFrame) -> DataFrame:
    """Full-period KPIs per campaign with its share of total spend.

    The campaign attributes come from the same aggregation as the sums, so no
    join with the campaign dimension is needed.
    """
    measures = needed_measures(STANDARD_SUMS, CAMPAIGN_KPIS)
    grouped = campaign_rollup(with_social(unified), measures, with_ad_groups=True)
    share = safe_ratio("spend", total_spend_units(unified)).alias("spend_pct_of_total")
    return finish(
        grouped.withColumn("spend_pct_of_total", share),
        [
            keys.campaign_key().alias("campaign_key"),
            keys.platform_key().alias("platform_key"),
            "platform",
            "campaign_id",
            "campaign_name",
            "campaign_objective",
            "ad_group_count",
        ],
        PLATFORM_OUT_SUMS,
        CAMPAIGN_KPIS,
        measures,
        ["spend_pct_of_total"],
    )


OBJECTIVE_KPIS = ("ctr", "cpa", "roas")


def agg_objective(unified: DataFrame) -> DataFrame:
    """KPIs per campaign objective across platforms, with spend share.

    roas divides revenue (google only) by all platforms' spend, on purpose.
    """
    measures = needed_measures(CORE_SUMS, OBJECTIVE_KPIS)
    per_campaign = campaign_rollup(unified, measures)
    grouped = per_campaign.groupBy("campaign_objective").agg(*resum(measures))
    share = share_of_total(grouped, "spend", "spend_pct_of_total", bounded=True)
    return finish(
        grouped.withColumn("spend_pct_of_total", share),
        ["campaign_objective"],
        CORE_SUMS,
        OBJECTIVE_KPIS,
        measures,
        ["spend_pct_of_total"],
    )


# ---------------------------------------------------------------- further rollups


def objective_rollup(unified: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Core KPIs per campaign objective (and further campaign-level columns)."""
    measures = needed_measures(CORE_SUMS, CORE_KPIS)
    per_campaign = campaign_rollup(unified, measures)
    grouped = per_campaign.groupBy("campaign_objective", *by).agg(*resum(measures))
    return finish(grouped, ["campaign_objective", *by], CORE_SUMS, CORE_KPIS, measures)


def kpi_by_objective_platform(unified: DataFrame) -> DataFrame:
    return objective_rollup(unified, ["platform"])


def kpi_by_week(unified: DataFrame) -> DataFrame:
    from adlake.functions.calendar import week_start

    dated = unified.where(F.col("ad_date").isNotNull())
    return kpi_rollup(dated, ["platform", week_start("ad_date").alias("week_start")])


def kpi_by_month_platform(unified: DataFrame) -> DataFrame:
    dated = unified.where(F.col("ad_date").isNotNull())
    return kpi_rollup(
        dated, ["platform", F.year("ad_date").cast("int").alias("year"), F.month("ad_date").cast("int").alias("month")]
    )


def kpi_weekend_vs_weekday(unified: DataFrame) -> DataFrame:
    from adlake.functions.calendar import is_weekend

    dated = unified.where(F.col("ad_date").isNotNull())
    return kpi_rollup(dated, ["platform", is_weekend("ad_date").alias("is_weekend")])


def kpi_by_day_of_week(unified: DataFrame) -> DataFrame:
    from adlake.functions.calendar import day_of_week

    dated = unified.where(F.col("ad_date").isNotNull())
    return kpi_rollup(dated, ["platform", day_of_week("ad_date").alias("day_of_week")])


def kpi_by_category(unified: DataFrame) -> DataFrame:
    from adlake.functions.classify import platform_category

    return kpi_rollup(unified, [platform_category("platform").alias("platform_category")])


def kpi_by_week_and_category(unified: DataFrame) -> DataFrame:
    """Weekly KPIs per platform category, Search versus Social."""
    from adlake.functions.calendar import week_start
    from adlake.functions.classify import platform_category

    dated = unified.where(F.col("ad_date").isNotNull())
    return kpi_rollup(dated, [platform_category("platform").alias("platform_category"), week_start("ad_date").alias("week_start")])


def kpi_by_ad_group(unified: DataFrame) -> DataFrame:
    """Full-period KPIs per (platform, campaign_id, ad_group_id), NULLs grouped together.

    One pass sums per ad group, day and name (hash aggregation, the name being a
    key); the day count and the greatest name come from that smaller result.
    """
    keys_ = ["platform", "campaign_id", "ad_group_id"]
    measures = needed_measures(CORE_SUMS, CORE_KPIS)
    per_name = unified.groupBy(*keys_, "ad_date", "ad_group_name").agg(*unit_sums(measures))
    per_day = per_name.groupBy(*keys_, "ad_date").agg(F.max("ad_group_name").alias("ad_group_name"), *resum(measures))
    extra = [F.max("ad_group_name").alias("ad_group_name"), F.count("ad_date").cast("long").alias("days")]
    per_group = per_day.groupBy(*keys_).agg(*extra, *resum(measures))
    return finish(per_group, [*keys_, "ad_group_name", "days"], CORE_SUMS, CORE_KPIS, measures)


def rollup_totals(fct: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Whether each rollup adds up to the fact, per core measure, and by how much it doesn't."""
    exact = "decimal(38,4)"

    def totals(name: str, df: DataFrame) -> DataFrame:
        named = {m: next(c for c in (m, f"total_{m}", "total_revenue") if c in df.columns) for m in CORE_SUMS}
        sums = df.agg(*(F.sum(F.col(column).cast(exact)).cast(exact).alias(m) for m, column in named.items()))
        pairs = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("total")) for m in CORE_SUMS))
        return sums.select(F.lit(name).alias("rollup"), F.inline(pairs))

    of_fact = totals("fact", fct).select("measure", F.col("total").alias("fact_total"))
    of_marts = union_all([totals(name, df) for name, df in marts.items()]).withColumnRenamed("total", "rollup_total")
    return of_marts.join(F.broadcast(of_fact), "measure").select(  # a row per measure
        "rollup",
        "measure",
        "fact_total",
        "rollup_total",
        (F.col("fact_total") - F.col("rollup_total")).cast(exact).alias("difference"),
        F.col("fact_total").eqNullSafe(F.col("rollup_total")).alias("passed"),
    )


def platform_summary(unified: DataFrame, total_label: str = "Total") -> DataFrame:
    """Headline table per platform plus a total row over all rows.

    The total is re-aggregated from the per-platform unit sums (three rows),
    which is exact and cheaper than a ROLLUP's duplicated input.
    """
    measures = ["spend", "conversions", "conversion_value", "clicks", "impressions"]
    per_platform = unified.groupBy("platform").agg(*unit_sums(measures))
    total = per_platform.agg(*resum(measures)).select(F.lit(total_label).alias("platform"), *measures)
    both = per_platform.unionByName(total)
    conv = both.select("platform", *from_units(measures))
    return conv.select(
        "platform",
        "spend",
        "conversions",
        safe_ratio("clicks", "impressions").alias("ctr"),
        safe_ratio("spend", "conversions").alias("cpa"),
        F.col("conversion_value").alias("revenue"),
        safe_ratio("conversion_value", "spend").alias("roas"),
    )


def metric_availability(fact_with_platform: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Per platform and metric: rows, non-NULL rows (NaN counts) and populated."""
    counts = fact_with_platform.groupBy("platform").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.col(m)).alias(f"n{i}") for i, m in enumerate(metrics)]
    )
    stacked = counts.select(
        "platform",
        "rows",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.lit(i).alias("ord"), F.col(f"n{i}").cast("long").alias("non_null_rows"))
                    for i, m in enumerate(metrics)
                ]
            )
        ),
    )
    return stacked.select(
        "platform", "metric", F.col("rows").cast("long").alias("rows"), "non_null_rows", (F.col("non_null_rows") > 0).alias("populated")
    )


def ranked_campaigns(agg_campaign_df: DataFrame, metric: str = "roas", k: int = 10, worst: bool = False) -> DataFrame:
    """The k best (or worst) campaigns by a KPI; NULLs excluded, ties by key.

    ``orderBy().limit(k)`` plans as a distributed top-k: each partition keeps
    its own k best rows and only those are merged.
    """
    order = F.col(metric).asc() if worst else F.col(metric).desc()
    top = agg_campaign_df.where(F.col(metric).isNotNull()).orderBy(order, F.col("campaign_key").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(order, F.col("campaign_key").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "campaign_key",
        "platform",
        "campaign_id",
        "campaign_name",
        "spend",
        "conversion_value",
        metric,
    )
