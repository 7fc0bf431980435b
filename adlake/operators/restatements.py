"""Restatements: platforms resend a report row with revised numbers.

The row with the latest ``loaded_at`` is the platform's final word.  Picking it
is an aggregation per grain with ``max_by``-style semantics, written as the
maximum of a struct whose first field is ``loaded_at``: Spark combines it
map-side, so only one candidate per grain and partition is shuffled, and ties
on ``loaded_at`` are broken deterministically by the remaining fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.functions.kpis import MONEY_MEASURES
from adlake.functions.ratios import money_units, safe_ratio, units_to_money
from adlake.operators.rollups import resum, unit_sums
from adlake.sources.feeds import GRAIN, UNIFIED_COLUMNS

CURRENT_COLUMNS = tuple(c for c, _ in UNIFIED_COLUMNS) + ("loaded_at",)


def latest_per_grain(rows: DataFrame, grain=GRAIN, order_col: str = "loaded_at") -> DataFrame:
    """One row per grain value (NULLs equal): the one with the greatest order_col."""
    value_cols = [c for c in rows.columns if c not in grain and c != order_col]
    # NaN in a float field would win every comparison after loaded_at; it only
    # matters for exact ties, where any row is acceptable.
    latest = F.max(F.struct(F.col(order_col).alias("__o"), *[F.col(c) for c in value_cols])).alias("__v")
    picked = rows.groupBy(*grain).agg(latest)
    return picked.select(*grain, *[F.col(f"__v.{c}").alias(c) for c in value_cols], F.col("__v.__o").alias(order_col))


def merge_restatements(unified_loaded: DataFrame) -> DataFrame:
    """Current version of every report row (unified columns plus loaded_at)."""
    return latest_per_grain(unified_loaded).select(*CURRENT_COLUMNS)


def restatement_report(unified_loaded: DataFrame) -> DataFrame:
    """Grains with more than one distinct load, with first and latest numbers."""
    first = F.min(F.struct("loaded_at", "spend", "conversions"))
    last = F.max(F.struct("loaded_at", "spend", "conversions"))
    per_grain = unified_loaded.groupBy(*GRAIN).agg(
        F.count_distinct("loaded_at").cast("long").alias("versions"), first.alias("f"), last.alias("l")
    )
    return per_grain.where(F.col("versions") > 1).select(
        *GRAIN,
        "versions",
        F.col("f.loaded_at").alias("first_loaded_at"),
        F.col("l.loaded_at").alias("last_loaded_at"),
        F.col("f.spend").alias("first_spend"),
        F.col("l.spend").alias("last_spend"),
        F.col("f.conversions").alias("first_conversions"),
        F.col("l.conversions").alias("last_conversions"),
    )


def reported_and_final_kpis(unified_loaded: DataFrame) -> DataFrame:
    """Monthly figures as reported, all rows counted, against each row's final version.

    A row's final value of a measure is the greatest non-NULL one of its latest load.
    """
    measures = ["spend", "conversions", "conversion_value"]
    dated = unified_loaded.where(F.col("ad_date").isNotNull())
    per_load = dated.groupBy(*GRAIN, "loaded_at").agg(
        *unit_sums(measures), *(F.max(money_units(m) if m in MONEY_MEASURES else F.col(m)).alias(f"final_{m}") for m in measures)
    )
    final = [f"final_{m}" for m in measures]
    per_row = per_load.groupBy(*GRAIN).agg(*resum(measures), F.max(F.struct("loaded_at", *final)).alias("last"))
    month = [F.year("ad_date").alias("year"), F.month("ad_date").alias("month")]
    sums = per_row.select("*", "last.*").groupBy("platform", *month).agg(*resum(measures), *resum(final))
    out = sums.select(
        "platform",
        "year",
        "month",
        *(
            (units_to_money(prefix + m) if m in MONEY_MEASURES else F.col(prefix + m)).alias(f"{kind}_{m}")
            for m in measures
            for kind, prefix in (("reported", ""), ("final", "final_"))
        ),
    )
    cpas = [safe_ratio(f"{kind}_spend", f"{kind}_conversions").alias(f"{kind}_cpa") for kind in ("reported", "final")]
    return out.select("*", *cpas)
