"""Small hand-made feeds with known answers (all values invented for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from adlake.sources.feeds import FACEBOOK, GOOGLE, TIKTOK

D = dt.date
LOADED = dt.datetime(2024, 3, 5, 6, 0, 0)

FACEBOOK_ROWS = [
    (D(2024, 3, 2), "f_1", "Spring Brand Video", "fs_1", "Broad", 1000, 50, Decimal("25.00"), 5, 400, 0.05, 800, 1.25, LOADED),
    (D(2024, 3, 4), "f_2", "Misc", "fs_2", "Paused", 0, 0, Decimal("0.00"), 0, 0, None, 0, None, LOADED),
]
GOOGLE_ROWS = [
    (D(2024, 3, 2), "g_1", "Search Brand", "ga_1", "Exact", 2000, 100, Decimal("50.00"), 10, Decimal("400.00"), 0.05, 0.50, 8, 0.60, LOADED),
    (D(2024, 3, 4), "g_1", "Search Brand", "ga_2", "Phrase", 8000, 100, Decimal("100.00"), 0, Decimal("0.00"), 0.0125, 1.00, 6, 0.40, LOADED),
]
TIKTOK_ROWS = [
    (D(2024, 3, 2), "t_1", "Creator Collab Retarget", "ta_1", "Clips", 10000, 200, Decimal("125.00"), 5,
     5000, 4000, 3000, 2000, 1000, 300, 150, 50, LOADED),
]


def feeds(spark: SparkSession, facebook=None, google=None, tiktok=None) -> dict[str, DataFrame]:
    return {
        "facebook": spark.createDataFrame(FACEBOOK_ROWS if facebook is None else facebook, FACEBOOK.landing_schema()),
        "google": spark.createDataFrame(GOOGLE_ROWS if google is None else google, GOOGLE.landing_schema()),
        "tiktok": spark.createDataFrame(TIKTOK_ROWS if tiktok is None else tiktok, TIKTOK.landing_schema()),
    }
