"""Staging and unification: from each platform's landed feed to one relation.

Staging renames, casts and tags a feed; conforming orders the columns to the
unified schema and pads measures the platform does not report with typed NULLs
(a missing measure is "not reported", never 0); unifying is a UNION ALL that
keeps every row, repeats included.  All of this is projection and union, so
Spark plans it as a narrow, shuffle-free scan of the feeds.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.sources.feeds import FEEDS_BY_PLATFORM, UNIFIED_COLUMNS, UNIFIED_TYPES, FeedSpec


def stage(raw: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Conformed staging form of one feed: platform tag, renamed and cast columns.

    ``keep`` names extra raw columns (such as ``loaded_at``) to carry along
    unchanged after the staged ones.
    """
    exprs = [f"'{spec.platform}' AS platform"]
    for raw_name, _ in spec.columns:
        if raw_name in spec.dropped:
            continue
        name = spec.unified_name(raw_name)
        exprs.append(f"CAST(`{raw_name}` AS {UNIFIED_TYPES[name]}) AS `{name}`")
    return raw.selectExpr(*exprs, *[f"`{k}`" for k in keep])


def conform(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Orders columns to the unified schema; absent measures become typed NULLs."""
    present = set(staged.columns)
    cols = [
        (F.col(name) if name in present else F.lit(None).cast(t)).alias(name) for name, t in UNIFIED_COLUMNS
    ]
    cols += [F.col(k) for k in keep]
    return staged.select(*cols)


def unify(staged: Mapping[str, DataFrame] | list[DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """UNION ALL of conformed feeds; duplicates are kept."""
    frames = list(staged.values()) if isinstance(staged, Mapping) else list(staged)
    conformed = [conform(df, keep) for df in frames]
    return reduce(lambda a, b: a.unionByName(b), conformed)


def conformed_sql(spec: FeedSpec, keep: tuple[str, ...] = ()) -> list[str]:
    """One projection (as SQL) that stages a feed and conforms it to the unified schema."""
    reported = {spec.unified_name(raw): raw for raw, _ in spec.columns if raw not in spec.dropped}
    exprs = []
    for name, t in UNIFIED_COLUMNS:
        if name == "platform":
            exprs.append(f"'{spec.platform}' AS platform")
        elif name in reported:
            exprs.append(f"CAST(`{reported[name]}` AS {t}) AS `{name}`")
        else:
            exprs.append(f"CAST(NULL AS {t}) AS `{name}`")
    return exprs + [f"`{k}`" for k in keep]


def unified_from_raw(raw_feeds: Mapping[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage every landed feed (keyed by platform) and unify them.

    Each feed is staged and conformed in a single projection written as SQL,
    which keeps plan construction cheap; the result equals ``unify`` of
    ``stage`` for every feed.
    """
    conformed = [df.selectExpr(*conformed_sql(FEEDS_BY_PLATFORM[p], keep)) for p, df in raw_feeds.items()]
    return reduce(lambda a, b: a.unionByName(b), conformed)
