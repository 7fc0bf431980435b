"""Classification rules: campaign objectives and platform attributes.

Users can pass their own rule lists; the defaults below are the product's
documented behaviour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlake.functions.ratios import col_of

# Campaign objective rules in priority order: the first objective whose keyword
# occurs in the lowercased campaign name wins; no match (or no name) is "Other".
OBJECTIVE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Conversion", ("retarget", "remarket", "conversion", "shopping")),
    ("Engagement", ("video", "influencer", "collab")),
    ("Awareness", ("aware", "brand")),
    ("Traffic", ("traffic", "search", "generic", "drive")),
)
OTHER_OBJECTIVE = "Other"
OBJECTIVES: tuple[str, ...] = tuple(o for o, _ in OBJECTIVE_RULES) + (OTHER_OBJECTIVE,)

# Platform attributes: category, video capability and revenue reporting.
PLATFORM_CATEGORY = {"google": "Search", "facebook": "Social", "tiktok": "Social"}
VIDEO_PLATFORMS = ("facebook", "tiktok")
REVENUE_PLATFORMS = ("google",)
PLATFORMS: tuple[str, ...] = ("facebook", "google", "tiktok")


def campaign_objective(
    name: Column | str,
    rules: Sequence[tuple[str, Sequence[str]]] = OBJECTIVE_RULES,
    other: str = OTHER_OBJECTIVE,
) -> Column:
    """Objective of a campaign from its name (case-insensitive substring rules)."""
    lowered = F.lower(col_of(name))
    expr = None
    for objective, keywords in rules:
        cond = None
        for k in keywords:
            c = lowered.contains(k.lower())
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, objective) if expr is None else expr.when(cond, objective)
    return expr.otherwise(other) if expr is not None else F.lit(other)


def platform_category(platform: Column | str = "platform", categories: dict[str, str] = PLATFORM_CATEGORY) -> Column:
    p = col_of(platform)
    expr = None
    for name, cat in categories.items():
        expr = F.when(p == name, cat) if expr is None else expr.when(p == name, cat)
    return expr if expr is not None else F.lit(None).cast("string")


def flag_in(platform: Column | str, members: Sequence[str]) -> Column:
    """True when the platform is one of members, false otherwise (never NULL)."""
    return F.coalesce(col_of(platform).isin(*members), F.lit(False))


def platform_attribute_columns(platform: Column | str = "platform") -> list[Column]:
    return [
        platform_category(platform).alias("platform_category"),
        flag_in(platform, VIDEO_PLATFORMS).alias("is_video_platform"),
        flag_in(platform, REVENUE_PLATFORMS).alias("reports_revenue"),
    ]
