"""Time-series views: running totals, trailing windows, week over week, anomalies.

Each operator first aggregates to a daily (or weekly) grain per series, then
applies a window over that small series.  Windows are partitioned by the series
key and ordered by a day number, so a frame such as "the 7 calendar days
ending today" is a range frame over days, not a count of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.functions.calendar import week_start
from adlake.functions.classify import campaign_objective
from adlake.functions.ratios import money_units, safe_ratio, units_to_money
from adlake.operators.rollups import from_units, unit_sums
from adlake.operators.star import dim_campaign


def daily_series(unified: DataFrame, by: list[str], measures: list[str]) -> DataFrame:
    """Unit sums per series key and non-NULL day, with a day number for range frames."""
    return (
        unified.where(F.col("ad_date").isNotNull())
        .groupBy(*by, "ad_date")
        .agg(*unit_sums(measures))
        .withColumn("day_no", F.unix_date("ad_date"))
    )


def campaign_cumulative_spend(unified: DataFrame) -> DataFrame:
    """Daily and running spend per (platform, campaign_id) over its life."""
    daily = daily_series(unified, ["platform", "campaign_id"], ["spend"])
    w = Window.partitionBy("platform", "campaign_id").orderBy("day_no").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "platform",
        "campaign_id",
        "ad_date",
        units_to_money("spend").alias("spend"),
        units_to_money(F.sum("spend").over(w)).alias("cumulative_spend"),
    )


def rolling_7day_platform_kpis(unified: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-calendar-day sums and ratios per platform and day present."""
    measures = ["impressions", "clicks", "spend", "conversions"]
    daily = daily_series(unified, ["platform"], measures)
    w = Window.partitionBy("platform").orderBy("day_no").rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        "platform", "ad_date", *[F.sum(m).over(w).cast("long").alias(m) for m in measures]
    ).select("platform", "ad_date", *from_units(measures))
    return rolled.select(
        "platform",
        "ad_date",
        F.col("impressions").alias("impressions_7d"),
        F.col("clicks").alias("clicks_7d"),
        F.col("spend").alias("spend_7d"),
        F.col("conversions").alias("conversions_7d"),
        safe_ratio("clicks", "impressions").alias("ctr_7d"),
        safe_ratio("spend", "conversions").alias("cpa_7d"),
    )


def platform_week_over_week(unified: DataFrame) -> DataFrame:
    """Weekly spend and CPA per platform against the calendar week before."""
    weekly = (
        unified.where(F.col("ad_date").isNotNull())
        .groupBy("platform", week_start("ad_date").alias("week_start"))
        .agg(*unit_sums(["spend", "conversions"]))
        .withColumn("day_no", F.unix_date("week_start"))
    )
    # The frame holds exactly the row dated seven days earlier, if that week had rows.
    prev = F.first("spend").over(Window.partitionBy("platform").orderBy("day_no").rangeBetween(-7, -7))
    out = weekly.select("platform", "week_start", "spend", "conversions", prev.alias("prev_spend"))
    out = out.select(
        "platform",
        "week_start",
        units_to_money("spend").alias("spend"),
        "conversions",
        units_to_money("prev_spend").alias("prev_spend"),
    )
    return out.select(
        "platform",
        "week_start",
        "spend",
        "conversions",
        safe_ratio("spend", "conversions").alias("cpa"),
        "prev_spend",
        (safe_ratio("spend", "prev_spend") - F.lit(1.0)).alias("spend_change"),
    )


def daily_spend_anomalies(unified: DataFrame, lookback_days: int = 28, min_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Flags platform-days whose spend departs sharply from the trailing weeks.

    The baseline is the mean and population standard deviation of the
    platform's daily spend over the days present in the ``lookback_days``
    calendar days before; it is NULL with fewer than ``min_days`` such days.
    """
    daily = daily_series(unified, ["platform"], ["spend"]).withColumn("spend", units_to_money("spend"))
    w = Window.partitionBy("platform").orderBy("day_no").rangeBetween(-lookback_days, -1)
    enough = F.count(F.lit(1)).over(w) >= min_days
    base = daily.select(
        "platform",
        "ad_date",
        "spend",
        F.when(enough, F.avg("spend").over(w)).alias("baseline_mean"),
        F.when(enough, F.stddev_pop("spend").over(w)).alias("baseline_std"),
    )
    z = F.try_divide(F.col("spend") - F.col("baseline_mean"), F.col("baseline_std"))
    return base.withColumn("z", z).withColumn("is_anomaly", F.coalesce(F.abs("z") > F.lit(threshold), F.lit(False)))


def daily_objective_spend_share(unified: DataFrame) -> DataFrame:
    """Each objective's spend and share of the day's spend across platforms.

    A campaign's objective comes from its greatest name over all of its rows;
    it is spread to the campaign's daily sums by a window over the campaign's
    (already aggregated) days, so no join is needed.
    """
    # Names are grouping keys here (hash aggregation); the window takes their maximum.
    per_day = unified.groupBy("platform", "campaign_id", "ad_date", F.col("campaign_name").alias("name")).agg(
        *unit_sums(["spend"])
    )
    name = F.max("name").over(Window.partitionBy("platform", "campaign_id"))
    tagged = per_day.withColumn("campaign_objective", campaign_objective(name)).where(F.col("ad_date").isNotNull())
    by_objective = tagged.groupBy("ad_date", "campaign_objective").agg(F.sum("spend").cast("long").alias("spend"))
    day_total = F.sum("spend").over(Window.partitionBy("ad_date"))
    return by_objective.select(
        "ad_date",
        "campaign_objective",
        units_to_money("spend").alias("spend"),
        safe_ratio("spend", day_total).alias("spend_pct_of_day"),
    )


def monthly_platform_spend_share(unified: DataFrame) -> DataFrame:
    """Each platform's spend and share of the month's spend: the budget mix over time.

    Spend is summed exactly per platform and calendar month of the reporting
    day (rows without a day are left out); the share divides by the month's
    spend over all platforms, NULL when that is 0 or NULL.
    """
    monthly = (
        unified.where(F.col("ad_date").isNotNull())
        .groupBy(F.trunc("ad_date", "month").alias("month_start"), "platform")
        .agg(*unit_sums(["spend", "conversions"]))
    )
    month_total = F.sum("spend").over(Window.partitionBy("month_start"))
    return monthly.select(
        "month_start",
        "platform",
        units_to_money("spend").alias("spend"),
        "conversions",
        safe_ratio(units_to_money("spend"), "conversions").alias("cpa"),
        safe_ratio("spend", month_total).alias("spend_pct_of_month"),
    )


# ---------------------------------------------------------------- causes of a change in CPA


def cpa_change_causes(unified: DataFrame) -> DataFrame:
    """Each month's change in cost per conversion, split into shifted budget and changed rates.

    The split is made between platforms, objectives and campaigns.  ``expected`` are
    the conversions that this month's budget would have brought at last month's rates;
    a unit without spend last month counts with its actual conversions.
    """
    month = F.trunc("ad_date", "month").alias("month")
    sums = [F.coalesce(F.sum(money_units("spend")), F.lit(0)).alias("spend"), F.coalesce(F.sum("conversions"), F.lit(0)).alias("conversions")]
    monthly = unified.where("ad_date is not null").groupBy("platform", "campaign_id", month).agg(*sums)
    objectives = dim_campaign(unified).select(F.col("platform").alias("p"), F.col("campaign_id").alias("c"), "campaign_objective")
    monthly = monthly.join(objectives, (F.col("platform") == F.col("p")) & F.col("campaign_id").eqNullSafe(F.col("c")))
    nothing = F.lit(None).cast("string")
    units = {"platform": ("platform", nothing), "objective": ("campaign_objective", nothing), "campaign": ("platform", "campaign_id")}
    named = F.array(*(F.struct(F.lit(level).alias("level"), F.struct(F.col(a).alias("a"), (F.col(b) if isinstance(b, str) else b).alias("b")).alias("unit")) for level, (a, b) in units.items()))
    per_unit = monthly.select("month", "spend", "conversions", F.inline(named)).groupBy("level", "unit", "month").agg(
        F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions")
    )

    def previous(column: str, by: list[str]) -> Column:
        months = Window.partitionBy(*by).orderBy("month")
        return F.when(F.lag("month").over(months) == F.add_months("month", -1), F.lag(column).over(months))

    by_unit = ["level", "unit"]
    rates = per_unit.withColumn("old_spend", previous("spend", by_unit)).withColumn("old_conversions", previous("conversions", by_unit))
    at_old_rate = F.when(F.col("old_spend") > 0, F.col("spend").cast("double") * F.col("old_conversions") / F.col("old_spend")).otherwise(F.col("conversions"))
    totals = rates.groupBy("level", "month").agg(
        units_to_money(F.sum("spend")).alias("spend"), F.sum("conversions").alias("conversions"), F.sum(at_old_rate).alias("expected")
    )
    cpa = totals.withColumn("cpa", safe_ratio("spend", "conversions")).withColumn("at_old_rates", safe_ratio("spend", "expected"))
    cpa = cpa.withColumn("previous_cpa", previous("cpa", ["level"]))
    mix = F.col("at_old_rates") - F.col("previous_cpa")
    rate = F.when(F.col("previous_cpa").isNotNull(), F.col("cpa") - F.col("at_old_rates"))
    effects = [F.round(effect, 4).cast("decimal(38,4)").alias(name) for name, effect in (("mix_effect", mix), ("rate_effect", rate))]
    return cpa.select("level", "month", "cpa", "previous_cpa", *effects)


# ---------------------------------------------------------------- gaps in delivery


def silences(deliveries: DataFrame, hours: int = 36) -> DataFrame:
    """Per platform, the times without a delivery for more than ``hours``.

    ``deliveries`` holds first and last load times (platform, first, last) of any
    stretches without a long gap.  A silence that lasts has no ``resumed_at``; the
    present is the latest load of any platform.
    """
    times = deliveries.select("platform", F.explode(F.array("first", "last")).alias("silent_from")).distinct()
    now = deliveries.select(F.max("last")).scalar()
    resumed = F.lead("silent_from").over(Window.partitionBy("platform").orderBy("silent_from"))
    gaps = times.withColumn("resumed_at", resumed).withColumn("until", F.coalesce("resumed_at", now))
    return gaps.where(F.col("silent_from") + F.expr(f"INTERVAL {hours} HOURS") < F.col("until")).drop("until")
