"""Streaming jobs: keep marts and current-state tables up to date as rows arrive.

Each job takes the streams of the three feeds (see ``adlake.streaming.feeds``),
a table path and a checkpoint folder.  Run with ``availableNow`` they process
everything that has arrived and stop; run with a processing-time trigger they
keep going.  Late rows and restatements are simply more input: nothing is
dropped by a watermark, because every aggregate here must stay exact.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.frames import union_all
from adlake.operators import rollups
from adlake.operators.restatements import CURRENT_COLUMNS
from adlake.operators.staging import unified_from_raw
from adlake.operators.timeseries import silences
from adlake.plans.incremental import PARTITION_COLUMN, bucket_of, merge_latest, month_of, read_merged
from adlake.sources import csv_lines
from adlake.sources.feeds import FEEDS, GRAIN
from adlake.sources.sinks import table_exists
from adlake.streaming.feeds import overwrite_sink, run_to_completion


def stream_platform_day_kpis(spark: SparkSession, streams: Mapping[str, DataFrame], table: str, checkpoint: str) -> DataFrame:
    """Keeps per platform-day sums current (complete mode, small state) and returns the KPIs."""
    sums = rollups.platform_day_sums(unified_from_raw(streams))
    run_to_completion(sums, checkpoint, overwrite_sink(table), output_mode="complete")
    return rollups.platform_day_from_sums(spark.read.parquet(table))


def stream_campaign_spend(spark: SparkSession, streams: Mapping[str, DataFrame], table: str, checkpoint: str) -> DataFrame:
    """Running rows, spend, conversions and latest load per (platform, campaign_id).

    Each batch passes on the campaigns it changed, and only the buckets that hold
    them are written again.
    """
    per_campaign = unified_from_raw(streams, keep=("loaded_at",)).groupBy("platform", "campaign_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        *rollups.unit_sums(["spend", "conversions"]),
        F.max("loaded_at").alias("last_loaded_at"),
    )

    bucketed = per_campaign.withColumn("bucket", bucket_of("platform", "campaign_id"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, batch, table, ["platform", "campaign_id"], order_col="rows", part_col="bucket")

    run_to_completion(bucketed, checkpoint, upsert)
    stored = read_merged(spark, table, part_col="bucket", schema=bucketed.schema)
    return stored.select("platform", "campaign_id", "rows", *rollups.from_units(["spend", "conversions"]), "last_loaded_at")


def stream_check_counts(spark: SparkSession, streams: Mapping[str, DataFrame], table: str, checkpoint: str) -> DataFrame:
    """Rows, NULL-key rows and rule failures per platform and load day."""
    u = unified_from_raw(streams, keep=("loaded_at",))
    null_key = F.col("ad_date").isNull() | F.col("campaign_id").isNull() | F.col("ad_group_id").isNull()
    # A rule with a NULL operand passes, so each rule is judged on its own.
    rules = [
        F.col("clicks") <= F.col("impressions"),
        F.col("conversions") <= F.col("clicks"),
        F.col("spend") >= F.lit(0),
    ]
    broken = None
    for r in rules:
        b = F.coalesce(~r, F.lit(False))
        broken = b if broken is None else (broken | b)
    counts = u.groupBy("platform", F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(null_key).cast("long").alias("null_key_rows"),
        F.count_if(broken).cast("long").alias("rule_failures"),
    )
    run_to_completion(counts, checkpoint, overwrite_sink(table), output_mode="complete")
    return spark.read.parquet(table)


def silent_platforms(spark: SparkSession, streams: Mapping[str, DataFrame], table: str, checkpoint: str, hours: int = 36) -> DataFrame:
    """Alerts for platforms that deliver nothing for more than ``hours``, with the time each resumed.

    The state is the first and last load time per platform and hour.  The alerts are
    written anew with every batch, so a silence is reported while it lasts.
    """
    loads = unified_from_raw(streams, keep=("loaded_at",)).where("loaded_at is not null")
    hourly = loads.groupBy("platform", F.date_trunc("hour", "loaded_at").alias("hour")).agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))

    def alert(batch: DataFrame, batch_id: int) -> None:
        silences(batch, hours).write.mode("overwrite").parquet(table)

    run_to_completion(hourly, checkpoint, alert, output_mode="complete")
    return spark.read.parquet(table)


def stream_upsert_restatements(spark: SparkSession, streams: Mapping[str, DataFrame], table: str, checkpoint: str) -> DataFrame:
    """Current version of every report row, merged batch by batch (latest loaded_at wins)."""
    rows = unified_from_raw(streams, keep=("loaded_at",)).withColumn(PARTITION_COLUMN, month_of("ad_date"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, batch, table, GRAIN)

    run_to_completion(rows, checkpoint, upsert, output_mode="append")
    return read_merged(spark, table, schema=rows.schema).select(*CURRENT_COLUMNS)


# ---------------------------------------------------------------- CSV uploads

COMMON_LANDED = ("file_name", "line_no", "platform", "ad_date", "campaign_id", "ad_group_id", "impressions", "clicks", "spend", "conversions")


def _common_form(landed: DataFrame, spec) -> DataFrame:
    return landed.select(
        "file_name",
        "line_no",
        F.lit(spec.platform).alias("platform"),
        F.col("date").alias("ad_date"),
        "campaign_id",
        F.col(spec.ad_group_id_column).alias("ad_group_id"),
        "impressions",
        "clicks",
        F.col(spec.spend_column).alias("spend"),
        "conversions",
    )


def stream_land_feed_files(spark: SparkSession, lines: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Lands uploaded CSV lines continuously with the strict rules, file by file.

    Each micro-batch stores its lines and then judges the files they belong to,
    with all of those files' lines so far.  So a late line changes the verdict
    on its file, however late it is: a file's latest verdict counts, and only the
    rows landed with it.  Lines are stored in buckets by file, and a batch reads
    the buckets of its files only.  Every write is keyed by the batch id, so a
    replayed batch overwrites its own output.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        new = f"{root}/lines/batch={batch_id}"
        batch.withColumn("bucket", bucket_of("file_name", buckets=256)).write.mode("overwrite").partitionBy("bucket").parquet(new)
        touched = spark.read.parquet(new).select("bucket", "file_name").distinct()
        buckets = [row[0] for row in touched.select("bucket").distinct().collect()]  # 256 at most
        so_far = spark.read.parquet(f"{root}/lines").where((F.col("batch") <= batch_id) & F.col("bucket").isin(buckets))
        theirs = so_far.join(touched.select("file_name"), "file_name", "left_semi")
        for spec in FEEDS:
            csv_lines.land_feed_csv(theirs, spec).write.mode("overwrite").parquet(f"{root}/landed/{spec.table}/batch={batch_id}")
        touched.select("file_name").write.mode("overwrite").parquet(f"{root}/judged/batch={batch_id}")

    run_to_completion(lines, checkpoint, process, output_mode="append")
    if not table_exists(spark, f"{root}/judged"):
        nothing = spark.createDataFrame([], lines.schema)
        return union_all([_common_form(csv_lines.land_feed_csv(nothing, spec), spec) for spec in FEEDS])
    return landed_lines(spark, root)


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The rows landed so far, in the common form: those of each file's latest verdict."""
    latest = spark.read.parquet(f"{root}/judged").groupBy("file_name").agg(F.max("batch").alias("batch"))
    parts = [spark.read.parquet(f"{root}/landed/{spec.table}").join(latest, ["file_name", "batch"], "left_semi") for spec in FEEDS]
    return union_all([_common_form(part, spec) for part, spec in zip(parts, FEEDS)])
