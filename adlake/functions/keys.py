"""Surrogate keys and integer date keys.

A surrogate key is the lowercase hex MD5 of its parts cast to text (dates as
yyyy-mm-dd) and joined with '-'.  ``concat_ws`` would silently skip a NULL
part, so a NULL part is replaced by a fixed sentinel first; keys built from
NULL parts therefore stay distinct from keys built from real values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlake.functions.ratios import col_of

# Text that stands in for a NULL key part (the conventional dbt-style sentinel).
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column | str) -> Column:
    texts = [F.coalesce(col_of(p).cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def platform_key(platform: Column | str = "platform") -> Column:
    return surrogate_key(platform)


def campaign_key(platform: Column | str = "platform", campaign_id: Column | str = "campaign_id") -> Column:
    return surrogate_key(platform, campaign_id)


def ad_performance_key(
    platform: Column | str = "platform",
    ad_date: Column | str = "ad_date",
    campaign_id: Column | str = "campaign_id",
    ad_group_id: Column | str = "ad_group_id",
) -> Column:
    return surrogate_key(platform, ad_date, campaign_id, ad_group_id)


def date_key(d: Column | str = "ad_date") -> Column:
    """yyyymmdd as an int; NULL for a NULL date."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def surrogate_key_sql(*parts: str) -> str:
    """SQL for ``surrogate_key`` over column names."""
    texts = [f"coalesce(CAST(`{p}` AS STRING), '{NULL_KEY_PART}')" for p in parts]
    return f"md5(concat_ws('-', {', '.join(texts)}))"


def date_key_sql(d: str = "ad_date") -> str:
    """SQL for ``date_key`` over a date column name."""
    return f"CAST(year(`{d}`) * 10000 + month(`{d}`) * 100 + dayofmonth(`{d}`) AS INT)"
