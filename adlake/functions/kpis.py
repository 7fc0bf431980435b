"""KPI definitions, written once and used at every grain.

Every KPI is a ratio of two measures.  At row level both operands are the
row's values; in a rollup both are group sums, so a rolled-up ratio is always
"sum over sum" and never an average of row ratios.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlake.functions.ratios import safe_ratio


@dataclass(frozen=True)
class Kpi:
    name: str
    numerator: str
    denominator: str
    scale: float | None = None

    def column(self) -> Column:
        return safe_ratio(self.numerator, self.denominator, self.scale).alias(self.name)

    def sql(self) -> str:
        """The same ratio as a SQL expression (without alias)."""
        r = f"try_divide(CAST(`{self.numerator}` AS DOUBLE), CAST(`{self.denominator}` AS DOUBLE))"
        return f"{r} * {float(self.scale)!r}D" if self.scale is not None else r


KPIS: dict[str, Kpi] = {
    k.name: k
    for k in (
        Kpi("ctr", "clicks", "impressions"),
        Kpi("cpc", "spend", "clicks"),
        Kpi("cpm", "spend", "impressions", 1000.0),
        Kpi("cvr", "conversions", "clicks"),
        Kpi("cpa", "spend", "conversions"),
        Kpi("roas", "conversion_value", "spend"),
        Kpi("aov", "conversion_value", "conversions"),
        Kpi("revenue_per_click", "conversion_value", "clicks"),
        Kpi("cpv", "spend", "video_views"),
        Kpi("vtr", "video_views", "impressions"),
        Kpi("hook_rate", "video_watch_25", "impressions"),
        Kpi("hold_rate", "video_watch_100", "video_watch_25"),
        Kpi("video_watch_25_rate", "video_watch_25", "video_views"),
        Kpi("video_watch_50_rate", "video_watch_50", "video_views"),
        Kpi("video_watch_75_rate", "video_watch_75", "video_views"),
        Kpi("video_completion_rate", "video_watch_100", "video_views"),
        Kpi("social_engagement_rate", "social_engagements", "impressions"),
    )
}

# Additive measures: counts are summed as bigint, money exactly (see ratios).
MONEY_MEASURES = frozenset({"spend", "conversion_value"})

# The measures every standard rollup sums, and the KPI sets of the rollups.
STANDARD_SUMS = (
    "impressions",
    "clicks",
    "spend",
    "conversions",
    "conversion_value",
    "video_views",
    "video_watch_25",
    "video_watch_100",
    "social_engagements",
)
CORE_SUMS = ("impressions", "clicks", "spend", "conversions", "conversion_value")
CORE_KPIS = ("ctr", "cpc", "cpa", "roas")
PLATFORM_KPIS = (
    "ctr", "cpc", "cpm", "cvr", "cpa", "roas", "aov", "cpv", "vtr",
    "hook_rate", "hold_rate", "video_completion_rate", "social_engagement_rate",
)
DAILY_KPIS = (
    "ctr", "cpc", "cpm", "cvr", "cpa", "roas", "aov", "revenue_per_click", "cpv", "vtr",
    "hook_rate", "hold_rate", "video_completion_rate", "social_engagement_rate",
)


def social_engagements(likes="likes", shares="shares", comments="comments") -> Column:
    """likes + shares + comments with NULL counted as 0, so never NULL."""
    return (
        F.coalesce(F.col(likes), F.lit(0)) + F.coalesce(F.col(shares), F.lit(0)) + F.coalesce(F.col(comments), F.lit(0))
    ).cast("long")


SOCIAL_ENGAGEMENTS_SQL = "CAST(coalesce(likes, 0) + coalesce(shares, 0) + coalesce(comments, 0) AS BIGINT)"
# likes + shares + comments / impressions: the rate where a macro pastes the sum in without
# parentheses; kept only to reproduce outputs computed that way.
SOCIAL_RATE_AS_WRITTEN_SQL = (
    "coalesce(likes, 0) + coalesce(shares, 0) + try_divide(CAST(coalesce(comments, 0) AS DOUBLE), CAST(impressions AS DOUBLE))"
)


def kpi_columns(names: Iterable[str]) -> list[Column]:
    return [KPIS[n].column() for n in names]


def needed_measures(sums: Sequence[str], kpis: Sequence[str]) -> list[str]:
    """Measures to sum for the given outputs, without repeats, in a stable order."""
    out: list[str] = []
    for m in list(sums) + [x for k in kpis for x in (KPIS[k].numerator, KPIS[k].denominator)]:
        if m not in out:
            out.append(m)
    return out
