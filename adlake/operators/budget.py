"""Spend response curves and budget reallocation.

The response of daily conversions to daily spend is fitted per platform as a
power law, conversions = alpha * spend ** beta, by ordinary least squares on
logarithms.  The fit needs only six sums per platform (n, sum x, sum y,
sum xy, sum xx, sum yy), which Spark aggregates map-side; beta below 1 means
diminishing returns.

Reallocation splits a total daily budget into equal increments and hands each
increment to the platform whose next increment buys the most conversions,
i.e. the lowest marginal CPA.  For concave curves (beta <= 1) this greedy
procedure is optimal and each platform's marginal gains fall with every
increment, so it can be written declaratively: every platform's candidate
increments and their marginal gains are generated, the best ``steps`` of them
are taken with a distributed top-k, and the winners are counted per platform.
A fitted beta above 1 (increasing returns) breaks that assumption; the
``diminishing_returns`` flag of the fit shows where it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.functions.ratios import money_sum, safe_ratio, units_to_money
from adlake.operators.rollups import unit_sums


def daily_platform_points(unified: DataFrame) -> DataFrame:
    """Daily spend and conversions per platform and non-NULL day."""
    daily = (
        unified.where(F.col("ad_date").isNotNull())
        .groupBy("platform", "ad_date")
        .agg(*unit_sums(["spend", "conversions"]))
    )
    return daily.select("platform", "ad_date", units_to_money("spend").alias("spend"), "conversions")


def spend_response_fit(unified: DataFrame) -> DataFrame:
    """Per platform: alpha, beta and fit quality of conversions = alpha * spend ** beta.

    Days with positive spend and conversions enter the log-log fit; the
    means describe all days with spend reported.
    """
    pts = daily_platform_points(unified)
    logs = pts.where((F.col("spend") > 0) & (F.col("conversions") > 0)).select(
        "platform", F.log("spend").alias("x"), F.log(F.col("conversions").cast("double")).alias("y")
    )
    s = logs.groupBy("platform").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )
    sxx_c = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    sxy_c = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    syy_c = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    beta = F.try_divide(sxy_c, sxx_c)
    fit = s.select(
        "platform",
        F.col("n").cast("long").alias("fit_days"),
        beta.alias("beta"),
        F.exp((F.col("sy") - beta * F.col("sx")) / F.col("n")).alias("alpha"),
        F.try_divide(sxy_c * sxy_c, sxx_c * syy_c).alias("r2"),
    )
    means = pts.where(F.col("spend").isNotNull()).groupBy("platform").agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        F.avg("spend").alias("mean_daily_spend"),
        F.avg("conversions").alias("mean_daily_conversions"),
    )
    out = means.join(fit, "platform", "left")
    marginal = F.col("alpha") * F.col("beta") * F.pow(F.col("mean_daily_spend"), F.col("beta") - F.lit(1.0))
    return out.select(
        "platform",
        "days",
        "fit_days",
        "alpha",
        "beta",
        "r2",
        "mean_daily_spend",
        "mean_daily_conversions",
        (F.col("beta") < 1).alias("diminishing_returns"),
        safe_ratio(F.lit(1.0), marginal).alias("marginal_cpa_at_mean"),
    )


def budget_reallocation(fit: DataFrame, budget_scale: float = 1.0, steps: int = 200) -> DataFrame:
    """Recommended daily spend per platform under a total cap.

    The cap is ``budget_scale`` times the current total of mean daily spend;
    it is split into ``steps`` equal increments, each given to the platform
    with the largest marginal conversions for it.
    """
    usable = fit.where(F.col("alpha").isNotNull() & F.col("beta").isNotNull() & (F.col("mean_daily_spend") > 0))
    cap = usable.select((F.sum("mean_daily_spend") * F.lit(budget_scale)).alias("cap")).scalar()
    step = cap / F.lit(float(steps))

    def response(spend):
        return F.col("alpha") * F.pow(spend, F.col("beta"))

    candidates = usable.select(
        "platform", "alpha", "beta", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("k")
    ).withColumn("gain", response((F.col("k") + 1) * step) - response(F.col("k") * step))
    best = candidates.orderBy(F.col("gain").desc(), F.col("platform"), F.col("k")).limit(steps)
    won = best.groupBy("platform").agg(F.count(F.lit(1)).alias("increments"))
    plan = usable.join(won, "platform", "left").withColumn("increments", F.coalesce("increments", F.lit(0)))
    rec = F.col("increments") * step

    def marginal_at(spend):
        return F.col("alpha") * F.col("beta") * F.pow(spend, F.col("beta") - F.lit(1.0))

    out = plan.select(
        "platform",
        F.col("mean_daily_spend").alias("current_daily_spend"),
        rec.alias("recommended_daily_spend"),
        response(F.col("mean_daily_spend")).alias("modelled_conversions_now"),
        response(rec).alias("modelled_conversions_recommended"),
        safe_ratio(F.lit(1.0), marginal_at(F.col("mean_daily_spend"))).alias("marginal_cpa_now"),
        safe_ratio(F.lit(1.0), marginal_at(rec)).alias("marginal_cpa_recommended"),
    )
    total = Window.partitionBy()
    return out.withColumn("spend_change", F.col("recommended_daily_spend") - F.col("current_daily_spend")).withColumn(
        "recommended_share", safe_ratio("recommended_daily_spend", F.sum("recommended_daily_spend").over(total))
    )


def budget_by_campaign(unified: DataFrame, min_share: float = 0.2) -> DataFrame:
    """The total budget shared out among campaigns for the most conversions.

    A budget b yields conversions * sqrt(b / spend).  The best split gives each
    campaign conversions**2 / spend times one common level, or ``min_share`` of
    its spend where that is more.  Raising some to their minimum leaves less for
    the others, so the level falls until no more campaigns are at theirs; only
    a row of totals per turn comes to the driver.
    """
    sums = unified.groupBy("platform", "campaign_id").agg(money_sum("spend").alias("spend"), F.sum("conversions").alias("conversions"))
    sums = sums.checkpoint()
    spending = F.coalesce(F.col("spend") > 0, F.lit(False))
    yielding = F.when(F.col("conversions") > 0, F.col("conversions")).otherwise(0).cast("double")
    pull, least = yielding * yielding / F.col("spend"), F.col("spend") * min_share
    active = sums.where(spending)
    budget, total_pull = active.agg(F.sum("spend"), F.sum(pull)).first()
    new_spend = F.col("spend")
    if total_pull:
        level = budget / total_pull
        while True:
            at_least = pull * level <= least
            reserved, open_pull = active.agg(F.sum(F.when(at_least, least).otherwise(0.0)), F.sum(F.when(~at_least, pull))).first()
            lower = (budget - reserved) / open_pull
            if lower >= level * (1 - 1e-14):
                break
            level = lower
        new_spend = F.when(spending, F.greatest(pull * level, least)).otherwise(F.col("spend"))
    expected = F.when(spending, yielding * F.sqrt(new_spend / F.col("spend"))).otherwise(F.col("conversions"))
    return sums.select("*", new_spend.alias("new_spend"), expected.cast("double").alias("expected_conversions"))
