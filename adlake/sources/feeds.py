"""Feed specifications: one per ad platform.

A spec names the landed table, lists its columns in file order with their
landing types, and says how each column maps onto the unified schema.  Adding
a platform means adding a spec; nothing else in the library names a platform's
raw columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY_TYPE = "decimal(18,4)"

# The conformed (unified) schema, in column order.
UNIFIED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("platform", "string"),
    ("ad_date", "date"),
    ("campaign_id", "string"),
    ("campaign_name", "string"),
    ("ad_group_id", "string"),
    ("ad_group_name", "string"),
    ("impressions", "bigint"),
    ("clicks", "bigint"),
    ("spend", "double"),
    ("conversions", "bigint"),
    ("conversion_value", "double"),
    ("video_views", "bigint"),
    ("reach", "bigint"),
    ("frequency", "double"),
    ("engagement_rate", "double"),
    ("video_watch_25", "bigint"),
    ("video_watch_50", "bigint"),
    ("video_watch_75", "bigint"),
    ("video_watch_100", "bigint"),
    ("likes", "bigint"),
    ("shares", "bigint"),
    ("comments", "bigint"),
    ("quality_score", "bigint"),
    ("search_impression_share", "double"),
)
UNIFIED_TYPES = dict(UNIFIED_COLUMNS)
GRAIN = ("platform", "ad_date", "campaign_id", "ad_group_id")


@dataclass(frozen=True)
class FeedSpec:
    platform: str
    table: str
    # (raw column, landing type) in file order, without loaded_at.
    columns: tuple[tuple[str, str], ...]
    # raw column -> unified column, for columns whose names differ.
    renames: dict[str, str] = field(default_factory=dict)
    # raw columns that the conformed form drops.
    dropped: tuple[str, ...] = ()

    @property
    def raw_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def unified_name(self, raw: str) -> str:
        return self.renames.get(raw, raw)

    def raw_name(self, unified: str) -> str:
        for raw, uni in self.renames.items():
            if uni == unified:
                return raw
        return unified

    @property
    def ad_group_id_column(self) -> str:
        return self.raw_name("ad_group_id")

    @property
    def spend_column(self) -> str:
        return self.raw_name("spend")

    @property
    def staged_names(self) -> list[str]:
        """Unified names of the columns this feed reports, in file order."""
        return [self.unified_name(c) for c, _ in self.columns if c not in self.dropped]

    def landing_schema(self, with_loaded_at: bool = True) -> T.StructType:
        fields = [T.StructField(c, spark_type(t)) for c, t in self.columns]
        if with_loaded_at:
            # Load times are wall-clock times without a zone, as stored.
            fields.append(T.StructField("loaded_at", T.TimestampNTZType()))
        return T.StructType(fields)


def spark_type(name: str) -> T.DataType:
    """The Spark type for a type name used in the specs."""
    simple = {
        "string": T.StringType(),
        "date": T.DateType(),
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "double": T.DoubleType(),
        "boolean": T.BooleanType(),
        "timestamp": T.TimestampType(),
    }
    if name in simple:
        return simple[name]
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unknown type {name}")


_COMMON_RENAMES = {"date": "ad_date"}

FACEBOOK = FeedSpec(
    platform="facebook",
    table="raw_facebook_ads",
    columns=(
        ("date", "date"),
        ("campaign_id", "string"),
        ("campaign_name", "string"),
        ("ad_set_id", "string"),
        ("ad_set_name", "string"),
        ("impressions", "bigint"),
        ("clicks", "bigint"),
        ("spend", MONEY_TYPE),
        ("conversions", "bigint"),
        ("video_views", "bigint"),
        ("engagement_rate", "double"),
        ("reach", "bigint"),
        ("frequency", "double"),
    ),
    renames={**_COMMON_RENAMES, "ad_set_id": "ad_group_id", "ad_set_name": "ad_group_name"},
)

GOOGLE = FeedSpec(
    platform="google",
    table="raw_google_ads",
    columns=(
        ("date", "date"),
        ("campaign_id", "string"),
        ("campaign_name", "string"),
        ("ad_group_id", "string"),
        ("ad_group_name", "string"),
        ("impressions", "bigint"),
        ("clicks", "bigint"),
        ("cost", MONEY_TYPE),
        ("conversions", "bigint"),
        ("conversion_value", MONEY_TYPE),
        ("ctr", "double"),
        ("avg_cpc", "double"),
        ("quality_score", "bigint"),
        ("search_impression_share", "double"),
    ),
    renames={**_COMMON_RENAMES, "cost": "spend"},
    dropped=("ctr", "avg_cpc"),
)

TIKTOK = FeedSpec(
    platform="tiktok",
    table="raw_tiktok_ads",
    columns=(
        ("date", "date"),
        ("campaign_id", "string"),
        ("campaign_name", "string"),
        ("adgroup_id", "string"),
        ("adgroup_name", "string"),
        ("impressions", "bigint"),
        ("clicks", "bigint"),
        ("cost", MONEY_TYPE),
        ("conversions", "bigint"),
        ("video_views", "bigint"),
        ("video_watch_25", "bigint"),
        ("video_watch_50", "bigint"),
        ("video_watch_75", "bigint"),
        ("video_watch_100", "bigint"),
        ("likes", "bigint"),
        ("shares", "bigint"),
        ("comments", "bigint"),
    ),
    renames={**_COMMON_RENAMES, "adgroup_id": "ad_group_id", "adgroup_name": "ad_group_name", "cost": "spend"},
)

FEEDS: tuple[FeedSpec, ...] = (FACEBOOK, GOOGLE, TIKTOK)
FEEDS_BY_PLATFORM = {f.platform: f for f in FEEDS}


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, table))


def read_feed(spark: SparkSession, base_dir: str, spec: FeedSpec) -> DataFrame:
    """The landed feed table of one platform."""
    return read_table(spark, base_dir, spec.table)


def read_feeds(spark: SparkSession, base_dir: str, feeds=FEEDS) -> dict[str, DataFrame]:
    """Landed feed tables keyed by platform."""
    return {f.platform: read_feed(spark, base_dir, f) for f in feeds}
