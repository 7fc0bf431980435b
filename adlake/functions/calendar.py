"""Calendar attributes of a date column.

Weeks are ISO weeks while ``year`` is the calendar year, so 2024-12-30 is in
year 2024 and week 1.  Days of week run from 0 (Sunday) to 6 (Saturday).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlake.functions.keys import date_key
from adlake.functions.ratios import col_of


def day_of_week(d: Column | str) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(col_of(d)) - 1).cast("int")


def is_weekend(d: Column | str) -> Column:
    return F.dayofweek(col_of(d)).isin(1, 7)


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", col_of(d).cast("timestamp")).cast("date")


def calendar_columns(d: Column | str = "ad_date") -> list[Column]:
    """The date dimension's columns, in order, for a date column."""
    d = col_of(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        day_of_week(d).alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    ]
