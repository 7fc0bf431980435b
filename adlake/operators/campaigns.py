"""Campaigns over time and across platforms."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.functions.classify import campaign_objective
from adlake.functions.ratios import money_units
from adlake.operators.rollups import agg_campaign
from adlake.operators.star import campaign_history, dim_campaign

CAMPAIGN = ("platform", "campaign_id")

# ---------------------------------------------------------------- names as of the day


def with_campaign_version(unified_loaded: DataFrame) -> DataFrame:
    """Every report row with the name and objective that its campaign had on that day.

    A day's version is the last one that began by then.  It is looked up once per
    campaign and day, and joined to the rows by campaign and day; so a campaign with
    many rows is spread over its days, and no row meets versions of other days.
    """
    day = [*CAMPAIGN, "ad_date"]
    version = F.struct("version", "campaign_name", "campaign_objective").alias("valid")
    starts = campaign_history(unified_loaded).select(*CAMPAIGN, F.col("valid_from").alias("ad_date"), version)
    days = unified_loaded.select(*day).dropna().distinct().withColumn("valid", F.lit(None).cast(starts.schema["valid"].dataType))
    up_to_day = Window.partitionBy(*CAMPAIGN).orderBy("ad_date")  # rows of the same day included
    known = days.withColumn("asked", F.lit(True)).unionByName(starts.withColumn("asked", F.lit(False)))
    known = known.withColumn("valid", F.last("valid", ignorenulls=True).over(up_to_day)).where("asked").drop("asked")
    rows = unified_loaded.withColumnRenamed("campaign_name", "reported_name").join(known, day, "left")
    return rows.select(
        "platform",
        "ad_date",
        "campaign_id",
        "ad_group_id",
        "reported_name",
        "valid.version",
        "valid.campaign_name",
        F.coalesce("valid.campaign_objective", campaign_objective(F.lit(None).cast("string"))).alias("campaign_objective"),
        "impressions",
        "clicks",
        "spend",
        "conversions",
        "conversion_value",
    )


# ---------------------------------------------------------------- changes between two versions of the mart

COMPARED = {"name": "campaign_name", "objective": "campaign_objective", "spend": "spend", "conversions": "conversions", "conversion_value": "conversion_value"}


def campaign_version(unified: DataFrame) -> DataFrame:
    """What is kept of the campaign mart to compare it with the next one."""
    return agg_campaign(unified).select(*CAMPAIGN, *(F.col(column).alias(name) for name, column in COMPARED.items()))


def campaign_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Campaigns that are new or have another name, objective or total; money counts to four decimals."""
    old = before.select(*CAMPAIGN, *(F.col(name).alias(f"old_{name}") for name in COMPARED), F.lit(True).alias("known"))
    new = now.select(*CAMPAIGN, *(F.col(name).alias(f"new_{name}") for name in COMPARED))
    same_campaign = [new[key].eqNullSafe(old[key]) for key in CAMPAIGN]
    both = new.join(old, same_campaign, "left").select(*(new[key] for key in CAMPAIGN), *(c for c in new.columns + old.columns if c not in CAMPAIGN))

    def exact(name: str) -> Column:
        return money_units(name) if name.endswith(("spend", "value")) else F.col(name)

    changed = F.lit(False)
    for name in COMPARED:
        changed = changed | ~exact(f"old_{name}").eqNullSafe(exact(f"new_{name}"))
    change = F.when(F.col("known").isNull(), "added").when(changed, "changed")
    pairs = [f"{side}_{name}" for name in COMPARED for side in ("old", "new")]
    return both.withColumn("change", change).where("change is not null").select(*CAMPAIGN, "change", *pairs)


# ---------------------------------------------------------------- the same campaign on several platforms

#: Names match if their edit distance is at most a tenth of the longer one's length.
TOLERANCE = 10
#: From this length on, a piece can have moved to so many places that names are compared by their length alone.
LONG = 100


def comparable_name(name: Column) -> Column:
    """The name in lower case, with runs of separators as one space."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ _|-]+", " "))


def similar_names(names: DataFrame) -> DataFrame:
    """(name, other, distance) of all different names within the tolerance; ``names`` are distinct.

    The distance is taken where a pair meets, so that only matches are shuffled again.
    """
    sized = names.select("name", F.length("name").alias("length"))
    pairs = names_sharing_a_piece(sized).union(long_names_of_like_length(sized)).where("name <> other")
    distance = F.expr("levenshtein(name, other, k)")  # -1 beyond k
    found = pairs.withColumn("distance", distance).where("distance >= 0").select("name", "other", "distance")
    return found.union(found.select("other", "name", "distance")).distinct()


def names_sharing_a_piece(sized: DataFrame) -> DataFrame:
    """(name, other, k) of names below ``LONG``, and names no longer than those, that may be k edits apart.

    A name with k edits allowed is cut into k + 1 pieces, one of which every match has
    whole.  Take the first piece i for which that holds with at most i edits before it and
    k - i after it: these bound how far it has moved.  So another name is cut only at those
    few places, for each length that a longer match can have.
    """
    k = F.expr(f"cast(length div {TOLERANCE} as int)").alias("k")
    parts = F.expr("explode(sequence(0, k))").alias("part")
    start = F.expr("cast(part * length div (k + 1) as int)").alias("start")
    size = F.expr("cast((part + 1) * length div (k + 1) - part * length div (k + 1) as int)").alias("size")
    cut = lambda rows: rows.where(f"length >= {TOLERANCE} and length < {LONG}").select("*", k).select("*", parts).select("*", start, size)
    longer = cut(sized).select("name", "k", "length", "part", F.expr("substring(name, start + 1, size)").alias("piece"))
    lengths = F.expr(f"explode(sequence(own_length, cast(own_length * {TOLERANCE} div {TOLERANCE - 1} as int)))").alias("length")
    moved = F.expr("explode(sequence(greatest(-part, own_length - length - k + part), least(part, own_length - length + k - part)))").alias("moved")
    shorter = (
        cut(sized.select(F.col("name").alias("other"), F.col("length").alias("own_length")).select("*", lengths))
        .select("*", moved)
        .where("start + moved >= 0 and start + moved + size <= own_length")
        .select("other", "length", "part", F.expr("substring(other, start + moved + 1, size)").alias("piece"))
    )
    return longer.join(shorter, ["length", "part", "piece"]).select("name", "other", "k")


def long_names_of_like_length(sized: DataFrame) -> DataFrame:
    """(name, other, k) of names from ``LONG`` on, and names up to k characters shorter."""
    k = F.expr(f"cast(length div {TOLERANCE} as int)").alias("k")
    near = F.expr("explode(sequence((length - k) div 10, length div 10))").alias("tens")
    longer = sized.where(f"length >= {LONG}").select("*", k).select("*", near)
    others = sized.select(F.col("name").alias("other"), F.col("length").alias("own_length"), F.expr("length div 10").alias("tens"))
    return longer.join(others, "tens").where("own_length between length - k and length").select("name", "other", "k")


def matching_campaigns(unified: DataFrame) -> DataFrame:
    """For each campaign and other platform, the campaign there with the nearest name within the tolerance."""
    named = dim_campaign(unified).dropna(subset=["campaign_id", "campaign_name"]).select(*CAMPAIGN, "campaign_name")
    named = named.withColumn("name", comparable_name(F.col("campaign_name"))).where("name <> ''")
    # Of equal names on a platform only the smallest id can be a match.
    first = F.min(F.struct("campaign_id", "campaign_name"))
    targets = named.groupBy("platform", "name").agg(first.alias("match")).select(F.col("platform").alias("match_platform"), F.col("name").alias("other"), "match")
    names = named.select("name").distinct()
    near = similar_names(names).union(names.select("name", F.col("name").alias("other"), F.lit(0).alias("distance")))
    best = (
        near.join(targets, "other")
        .groupBy("name", "match_platform", "distance").agg(F.min("match").alias("match"))
        .groupBy("name", "match_platform").agg(F.min_by(F.struct("match", "distance"), "distance").alias("best"))
    )
    # A campaign's own platform doesn't count, so the best is taken per platform.
    return named.join(best, "name").where("platform <> match_platform").select(
        *CAMPAIGN,
        "campaign_name",
        "match_platform",
        F.col("best.match.campaign_id").alias("match_campaign_id"),
        F.col("best.match.campaign_name").alias("match_name"),
        F.col("best.distance").cast("int").alias("distance"),
    )


# ---------------------------------------------------------------- levels of spending

SHORTEST_LEVEL = 14
#: Per cent by which a split must lower the squared deviations.
LEAST_GAIN = 30


def spend_levels(spend: np.ndarray, shortest: int = SHORTEST_LEVEL, gain: int = LEAST_GAIN) -> list[tuple[int, int]]:
    """Start and end of the levels in daily spend, given in whole units.

    Sums are Python's whole numbers and fractions are compared crosswise, so ties and
    limits are exact.
    """
    days = [int(units) for units in spend]
    total, squares = [0], [0]
    for units in days:
        total.append(total[-1] + units)
        squares.append(squares[-1] + units * units)
    done, waiting = [], [(0, len(days))]
    while waiting:
        start, end = waiting.pop()
        whole, n = total[end] - total[start], end - start
        best_at, best, below = None, 0, 1
        for at in range(start + shortest, end - shortest + 1):
            left, right = total[at] - total[start], total[end] - total[at]
            # The deviations fall by left ** 2 / days left + right ** 2 / days right - whole ** 2 / n.
            a, b = at - start, end - at
            fall, divisor = (left * b - right * a) ** 2, a * b
            if best_at is None or fall * below > best * divisor:
                best_at, best, below = at, fall, divisor
        deviations = n * (squares[end] - squares[start]) - whole * whole  # times n, as the falls are
        if best_at is not None and best > 0 and 100 * best >= gain * deviations * below:
            waiting += [(best_at, end), (start, best_at)]
        else:
            done.append((start, end))
    return sorted(done)


def campaign_spend_levels(unified: DataFrame) -> DataFrame:
    """The levels of each campaign's daily spend, from its first to its last day.

    Spend is summed per day first, so a campaign costs a task one number per day.
    """
    days = unified.dropna(subset=["ad_date", "campaign_id"]).groupBy(*CAMPAIGN, "ad_date").agg(F.coalesce(F.sum(money_units("spend")), F.lit(0)).alias("units"))

    def levels(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        day = pd.to_datetime(own["ad_date"])
        place = (day - day.min()).dt.days.to_numpy()
        spend = np.zeros(place.max() + 1, dtype=np.int64)
        spend[place] = own["units"]
        found = spend_levels(spend)
        date = lambda at: (day.min() + pd.Timedelta(days=at)).date()
        return pd.DataFrame({
            "platform": key[0],
            "campaign_id": key[1],
            "level": range(1, len(found) + 1),
            "first_day": [date(start) for start, _ in found],
            "last_day": [date(end - 1) for _, end in found],
            "daily_spend": [int(spend[start:end].sum()) / 10_000 / (end - start) for start, end in found],
        })

    return days.groupBy(*CAMPAIGN).applyInPandas(
        levels, "platform string, campaign_id string, level int, first_day date, last_day date, daily_spend double"
    )
