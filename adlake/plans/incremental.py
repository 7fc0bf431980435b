"""Incremental upserts into stored tables: the latest version of each key wins.

A stored table is split into parts (such as months of the reporting day), and each
part has two slots.  A merge reads back only the parts that the new rows touch,
keeps the greatest ``loaded_at`` per key, and writes the result to the slot that is
not in use.  A small table then names the current slot of every part.  Until it is
there, readers see the table as it was; so a merge that stops half-way loses
nothing, and replaying a batch gives the same table.

The next merge of a part replaces its older slot, so a table never takes more than
twice its size.  A query that reads a part while it is merged twice has to be run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlake.functions.frames import union_all
from adlake.operators.restatements import latest_per_grain
from adlake.operators.staging import unified_from_raw
from adlake.operators.star import FACT_COLUMNS, fct_ad_performance
from adlake.sources.feeds import GRAIN, UNIFIED_TYPES
from adlake.sources.sinks import table_exists

PARTITION_COLUMN = "ad_month"
CURRENT = "part string, slot int, merge int"


def month_of(date_col: str = "ad_date") -> Column:
    return F.coalesce(F.date_format(date_col, "yyyy_MM"), F.lit("undated"))


def bucket_of(*columns: str, buckets: int = 64) -> Column:
    """One of a fixed number of parts, by hash."""
    return F.format_string("b%02d", F.pmod(F.xxhash64(*columns), F.lit(buckets)))


def current_parts(spark: SparkSession, path: str) -> tuple[int, dict[str, int]]:
    """The number of merges so far, and the current slot of each part."""
    if not table_exists(spark, f"{path}/current"):
        return 0, {}
    rows = spark.read.schema(CURRENT).parquet(f"{path}/current").collect()  # a row per part, of the last two merges
    last = max(row["merge"] for row in rows)
    return last, {row["part"]: row["slot"] for row in rows if row["merge"] == last}


def read_merged(
    spark: SparkSession, path: str, parts: dict[str, int] | None = None, part_col: str = PARTITION_COLUMN, schema: T.StructType | None = None
) -> DataFrame:
    """The current rows of a merged table, or of some of its parts.

    ``schema`` is that of a table into which no row has been merged yet.
    """
    parts = current_parts(spark, path)[1] if parts is None else parts
    if not parts and schema is not None:
        return spark.createDataFrame([], schema)
    in_use = F.lit(False)
    for slot in (0, 1):
        in_use = in_use | ((F.col("slot") == slot) & F.col(part_col).isin([part for part, s in parts.items() if s == slot]))
    return spark.read.parquet(f"{path}/data").where(in_use).drop("slot")


def merge_latest(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    order_col: str = "loaded_at",
    part_col: str = PARTITION_COLUMN,
    pick: Callable[[DataFrame, Sequence[str], str], DataFrame] = latest_per_grain,
    also: Callable[[int, DataFrame | None, DataFrame], None] | None = None,
) -> None:
    """Upserts ``updates`` into the table at ``path``: per key, the greatest order_col wins.

    ``updates`` must carry ``part_col``, a text; rows of one key must always map
    to the same part.  ``also(merge, before, now)`` may store what follows from the
    touched parts' rows, under the number of the merge; it becomes current with them.
    """
    touched = [row[0] for row in updates.select(part_col).distinct().collect()]  # bounded by the calendar or the buckets
    if not touched:
        return
    last, parts = current_parts(spark, path)
    rows, before = updates, None
    if stored := {part: parts[part] for part in touched if part in parts}:
        before = read_merged(spark, path, stored, part_col).select(*updates.columns)
        rows = rows.unionByName(before)
    in_slot_1 = F.col(part_col).isin([part for part, slot in stored.items() if slot == 0])
    merged = pick(rows, tuple(keys), order_col).withColumn("slot", in_slot_1.cast("int"))
    writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")  # replaces the slots written to
    writer = writer.option("compression", "zstd")  # hexadecimal keys take half the space
    writer.partitionBy(part_col, "slot").parquet(f"{path}/data")
    written = {part: 1 - stored.get(part, 1) for part in touched}
    if also:
        also(last + 1, before, read_merged(spark, path, written, part_col))
    parts |= written
    current = spark.createDataFrame([(part, slot, last + 1) for part, slot in sorted(parts.items())], CURRENT)
    current.coalesce(1).write.mode("overwrite").parquet(f"{path}/current/half={(last + 1) % 2}")


# ---------------------------------------------------------------- merging what has been loaded since


@dataclass(frozen=True)
class Load:
    """The feed rows loaded within one period, up to the start of the next one."""

    start: dt.date
    end: dt.date | None
    n_rows: dict[str, int]
    last_loaded_at: dt.datetime

    def within(self) -> Column:
        from_start = F.col("loaded_at") >= F.lit(self.start).cast("timestamp_ntz")
        return from_start if self.end is None else from_start & (F.col("loaded_at") < F.lit(self.end).cast("timestamp_ntz"))


PROGRESS = "period string, period_start date, n_rows map<string,bigint>, last_merged_loaded_at timestamp_ntz"


def loads(raw_feeds: dict[str, DataFrame], period: str = "quarter") -> list[Load]:
    """Every loading period present, oldest first.

    Only counts reach the driver, a row per period and feed.  The days are dates,
    so the session's time zone plays no part.
    """
    loaded = F.to_date("loaded_at")
    first_day = (loaded if period == "day" else F.trunc(loaded, period)).alias("start")
    last = F.max(F.col("loaded_at").cast("timestamp_ntz")).alias("last")
    counts = union_all(
        [
            raw.where("loaded_at is not null").groupBy(first_day).agg(F.count("*").alias("n"), last).select(F.lit(platform).alias("platform"), "*")
            for platform, raw in raw_feeds.items()
        ]
    ).collect()
    starts = sorted({row["start"] for row in counts})
    result = []
    for start, end in zip(starts, [*starts[1:], None]):
        of_period = [row for row in counts if row["start"] == start]
        result.append(Load(start, end, {row["platform"]: row["n"] for row in of_period}, max(row["last"] for row in of_period)))
    return result


def merge_new_loads(
    spark: SparkSession,
    raw_feeds: dict[str, DataFrame],
    to_stored: Callable[[DataFrame], DataFrame],
    path: str,
    progress_path: str,
    period: str = "quarter",
    together: bool = False,
    **how: Callable,
) -> DataFrame:
    """Merges the loading periods not merged yet into the table at ``path``, by grain, and returns the table.

    ``to_stored`` turns unified rows into the table's; ``how`` goes to merge_latest.  Periods are merged one by
    one, or ``together``.  After each merge its row counts per feed are noted.  A
    later run skips periods with the same counts, and merges a period again if any
    feed has gained rows in it; without new rows nothing is written.
    """
    merged = []
    if table_exists(spark, progress_path):
        done = spark.read.schema(PROGRESS).parquet(progress_path).where(F.col("period") == period)
        merged = [(row["period_start"], row["n_rows"]) for row in done.collect()]  # a row per period and merge
    new = [load for load in loads(raw_feeds, period) if (load.start, load.n_rows) not in merged]
    for batch in [new] if together and new else [[load] for load in new]:
        within = batch[0].within()
        for load in batch[1:]:
            within = within | load.within()
        rows = unified_from_raw({platform: raw.where(within) for platform, raw in raw_feeds.items()}, keep=("loaded_at",))
        merge_latest(spark, to_stored(rows), path, GRAIN, **how)
        notes = [(period, load.start, load.n_rows, load.last_loaded_at) for load in batch]
        spark.createDataFrame(notes, PROGRESS).coalesce(1).write.mode("append").parquet(progress_path)
    schema = to_stored(unified_from_raw(raw_feeds, keep=("loaded_at",))).schema
    return read_merged(spark, path, schema=schema)


def with_month(unified_loaded: DataFrame) -> DataFrame:
    return unified_loaded.withColumn(PARTITION_COLUMN, month_of())


#: Columns that the stored fact has besides its own: the rest of the grain, and what merging needs.
FACT_TABLE_EXTRAS = (*(c for c in GRAIN if c not in FACT_COLUMNS), "loaded_at", PARTITION_COLUMN)


def fact_updates(unified_loaded: DataFrame) -> DataFrame:
    """Fact rows of new unified rows.

    They are merged by the columns of the grain, because the surrogate key joins
    those with dashes, and ids may hold dashes too.
    """
    return fct_ad_performance(with_month(unified_loaded), carry=FACT_TABLE_EXTRAS)


def latest_facts(fact_rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The latest fact row per key.

    Only reported columns are shuffled: surrogate keys and ratios are more than half of
    a fact row, and follow from the others.
    """
    reported = [c for c in fact_rows.columns if c in UNIFIED_TYPES or c in FACT_TABLE_EXTRAS]
    latest = latest_per_grain(fact_rows.select(*reported), tuple(keys), order_col)
    return fct_ad_performance(latest, carry=FACT_TABLE_EXTRAS)


def incremental_fact_upsert(
    spark: SparkSession,
    raw_feeds: dict[str, DataFrame],
    fact_path: str,
    progress_path: str,
    period: str = "quarter",
) -> DataFrame:
    """Merges the feeds into the stored fact one loading period at a time."""
    return merge_new_loads(spark, raw_feeds, fact_updates, fact_path, progress_path, period, pick=latest_facts).select(*FACT_COLUMNS)
