"""Ready-to-run jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding the landed Parquet tables
(``raw_facebook_ads``, ``raw_google_ads``, ``raw_tiktok_ads``, ``feed_lines``,
``feed_manifest``, ``feed_files``) and returns a DataFrame.  Jobs that store
tables or checkpoints keep them inside the shared folder named by
``spark.checkpoint.dir``, in a place that depends on the job and its input folder
only: a second run replaces the tables of the first, or goes on from them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.frames import union_all
from adlake.operators import approx, audits, budget, campaigns, quality, restatements, rollups, star, timeseries
from adlake.operators.staging import stage, unified_from_raw
from adlake.plans import incremental, live_rollups, marts
from adlake.plans.folders import job_dir, state_dir
from adlake.sources import csv_files, csv_lines
from adlake.session import shared_dir
from adlake.sources.feeds import FACEBOOK, FEEDS, GOOGLE, GRAIN, TIKTOK, FeedSpec, read_feed, read_feeds, read_table
from adlake.sources.sinks import export_csv, land_raw, stored, write_table, write_tables
from adlake.streaming import feeds as stream_feeds
from adlake.streaming import jobs as streaming

FEED_TABLES = tuple(spec.table for spec in FEEDS)

# ---------------------------------------------------------------- inputs


def unified(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return unified_from_raw(read_feeds(spark, base_dir), keep)


def fact_with_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.fct_ad_performance(unified(spark, base_dir), carry=("platform",))


# ---------------------------------------------------------------- staging and star


def stage_facebook(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage(read_feed(spark, base_dir, FACEBOOK), FACEBOOK)


def stage_google(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage(read_feed(spark, base_dir, GOOGLE), GOOGLE)


def stage_tiktok(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage(read_feed(spark, base_dir, TIKTOK), TIKTOK)


def build_unified(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unified relation; staging and unified are exposed as temporary views."""
    layers = marts.build_layers(read_feeds(spark, base_dir))
    marts.publish_views(layers)
    return spark.table("int_ads_unified")


def build_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the fact table (replaced on each run) and returns it as stored."""
    path = f"{job_dir(spark, 'fact', base_dir)}/fct_ad_performance"
    write_table(star.fct_ad_performance(unified(spark, base_dir)), path)
    return spark.read.parquet(path)


def star_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact with the attributes of all three dimensions, for BI tools."""
    u = unified(spark, base_dir)
    return star.star_view(star.fct_ad_performance(u), star.dim_date(u), star.dim_platform(u), star.dim_campaign(u))


def build_dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.dim_date(unified(spark, base_dir))


def build_dim_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.dim_platform(unified(spark, base_dir))


def build_dim_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.dim_campaign(unified(spark, base_dir))


# ---------------------------------------------------------------- marts and rollups


def agg_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.agg_overall(unified(spark, base_dir))


def agg_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.agg_platform(unified(spark, base_dir))


def agg_platform_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.agg_platform_day(unified(spark, base_dir))


def agg_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.agg_campaign(unified(spark, base_dir))


def agg_objective(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.agg_objective(unified(spark, base_dir))


def platform_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.platform_summary(unified(spark, base_dir))


def metric_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.metric_availability(fact_with_platform(spark, base_dir), star.FACT_METRICS)


def top_campaigns_by_roas(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return rollups.ranked_campaigns(agg_campaign(spark, base_dir), "roas", k)


def worst_campaigns_by_roas(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return rollups.ranked_campaigns(agg_campaign(spark, base_dir), "roas", k, worst=True)


def kpi_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.kpi_by_week(unified(spark, base_dir))


def kpi_by_month_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.kpi_by_month_platform(unified(spark, base_dir))


def kpi_weekend_vs_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.kpi_weekend_vs_weekday(unified(spark, base_dir))


def kpi_by_day_of_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.kpi_by_day_of_week(unified(spark, base_dir))


def kpi_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.kpi_by_category(unified(spark, base_dir))


def kpi_by_ad_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.kpi_by_ad_group(unified(spark, base_dir))


def kpi_by_objective_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.kpi_by_objective_platform(unified(spark, base_dir))


# ---------------------------------------------------------------- checks


def check_not_null_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.not_null_violations(star.fct_ad_performance(unified(spark, base_dir)))


def check_grain_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.grain_violations(unified(spark, base_dir))


def check_key_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    u = unified(spark, base_dir)
    return quality.key_duplicates(u, star.dim_campaign(u))


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    u = unified(spark, base_dir)
    return quality.accepted_value_violations(u, star.dim_campaign(u))


def check_range_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.range_violations(star.fct_ad_performance(unified(spark, base_dir)))


def check_orphan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    u = unified(spark, base_dir)
    return quality.orphan_keys(u, star.dim_date(u), star.dim_platform(u), star.dim_campaign(u))


def check_business_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.business_rule_violations(star.fct_ad_performance(unified(spark, base_dir)))


def raw_feed_not_null_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.raw_feed_not_null_violations(read_feeds(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.run_quality_report(spark, read_feeds(spark, base_dir), job_dir(spark, "checked", base_dir))


# ---------------------------------------------------------------- audits


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.duplicate_deliveries(read_feeds(spark, base_dir))


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.late_arrival_profile(read_feeds(spark, base_dir))


def campaign_rename_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.campaign_rename_audit(unified(spark, base_dir))


def cross_platform_campaign_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.cross_platform_campaign_ids(unified(spark, base_dir))


def video_funnel_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.video_funnel_by_campaign(read_feed(spark, base_dir, TIKTOK))


# ---------------------------------------------------------------- restatements


def merge_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges newly loaded report rows into the stored current-state table (one row per grain) and returns it."""
    run = state_dir(spark, "current", base_dir, FEED_TABLES)
    feeds = read_feeds(spark, base_dir)
    table = incremental.merge_new_loads(
        spark, feeds, incremental.with_month, f"{run}/ads_current", f"{run}/progress", "month", together=True
    )
    return table.select(*restatements.CURRENT_COLUMNS)


def restatement_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return restatements.restatement_report(unified(spark, base_dir, keep=("loaded_at",)))


# ---------------------------------------------------------------- time series


def campaign_cumulative_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.campaign_cumulative_spend(unified(spark, base_dir))


def rolling_7day_platform_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.rolling_7day_platform_kpis(unified(spark, base_dir))


def platform_week_over_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.platform_week_over_week(unified(spark, base_dir))


def daily_spend_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.daily_spend_anomalies(unified(spark, base_dir))


def daily_objective_spend_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.daily_objective_spend_share(unified(spark, base_dir))


# ---------------------------------------------------------------- approximate


def approx_ad_group_count_per_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_ad_group_count_per_campaign(unified(spark, base_dir))


def approx_distinct_ad_groups_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_ad_groups_per_day(unified(spark, base_dir))


def approx_spend_quantiles_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_spend_quantiles_by_platform(unified(spark, base_dir))


def approx_top_campaigns_by_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_top_campaigns_by_spend(unified(spark, base_dir))


# ---------------------------------------------------------------- build, gate, export


def rebuild_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.rebuild_marts(spark, read_feeds(spark, base_dir), job_dir(spark, "marts", base_dir))


def publish_named_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the nine marts as named tables and describes every column found there."""
    marts.publish_named_marts(spark, read_feeds(spark, base_dir), f"{job_dir(spark, 'named', base_dir)}/daily_sums")
    return marts.describe_marts(spark)


def build_marts_from_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """From uploaded report files to the nine stored marts; returns the daily KPIs per platform."""
    root = job_dir(spark, "uploads", base_dir)
    files = read_table(spark, base_dir, "feed_files")
    land_raw(spark, csv_files.load_feed_files(files), root)
    raw = {spec.platform: spark.read.parquet(f"{root}/{spec.table}") for spec in FEEDS}
    marts.rebuild_marts(spark, raw, f"{root}/marts")
    return spark.read.parquet(f"{root}/marts/agg_platform_day")


def check_rollup_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    layers = marts.build_layers(read_feeds(spark, base_dir), f"{job_dir(spark, 'totals', base_dir)}/daily_sums")
    return rollups.rollup_totals(layers["fct_ad_performance"], {name: layers[name] for name in marts.ROLLUPS})


def gated_build(spark: SparkSession, base_dir: str) -> DataFrame:
    run = job_dir(spark, "gated", base_dir)
    return marts.gated_build(spark, read_feeds(spark, base_dir), f"{run}/work", f"{run}/marts", f"{run}/exports")


def export_marts_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the nine marts as CSV.

    Each is computed from the feeds: daily sums, with nearly a row per report row, would
    have to be shuffled and stored beside the text.
    """
    layers = marts.build_layers(read_feeds(spark, base_dir))
    return export_csv(spark, {n: layers[n] for n in marts.MART_NAMES}, f"{job_dir(spark, 'exports', base_dir)}/csv")


# ---------------------------------------------------------------- CSV uploads


def _land(spark: SparkSession, base_dir: str, spec: FeedSpec) -> DataFrame:
    lines = read_table(spark, base_dir, "feed_lines")
    path = f"{job_dir(spark, 'landing', base_dir)}/{spec.table}"
    judged = stored(csv_lines.judge_records(csv_lines.of_feed(lines, spec), (spec,)))
    write_table(csv_lines.typed_rows(judged, spec), path)
    return spark.read.parquet(path)


def land_facebook_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strictly loads facebook uploads into the facebook landing table."""
    return _land(spark, base_dir, FACEBOOK)


def land_google_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strictly loads google uploads into the google landing table."""
    return _land(spark, base_dir, GOOGLE)


def land_tiktok_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strictly loads tiktok uploads into the tiktok landing table."""
    return _land(spark, base_dir, TIKTOK)


def feed_file_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return csv_lines.feed_file_load_report(read_table(spark, base_dir, "feed_lines"))


def quarantine_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes bad lines to a quarantine table, lands the good files, returns the quarantine."""
    run = job_dir(spark, "quarantine", base_dir)
    judged = stored(csv_lines.judge_records(read_table(spark, base_dir, "feed_lines")))
    tables = {"quarantine": csv_lines.bad_lines(judged)}
    tables.update({spec.table: csv_lines.typed_rows(judged, spec) for spec in FEEDS})
    write_tables(spark, tables, run)
    return spark.read.parquet(f"{run}/quarantine")


def reconcile_load_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return csv_lines.reconcile_load_counts(
        read_table(spark, base_dir, "feed_manifest"), read_table(spark, base_dir, "feed_lines")
    )


def load_csv_inferred(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads every feed's uploads with inferred column types (date pinned).

    Each feed's types are inferred by one aggregation over its lines; the typed
    rows are written per feed, and the result lists every column's inferred
    type with the number of rows loaded.
    """
    run = job_dir(spark, "inferred", base_dir)
    lines = read_table(spark, base_dir, "feed_lines")
    reports = []
    for spec in FEEDS:
        inferred = csv_lines.infer_column_types(lines, spec)
        types = {r["column_name"]: r["inferred_type"] for r in inferred.collect()}
        write_table(csv_lines.load_csv_inferred(lines, spec, types), f"{run}/{spec.table}")
        loaded = spark.read.parquet(f"{run}/{spec.table}")
        rows = loaded.select(F.count(F.lit(1)).cast("long")).scalar()
        reports.append(inferred.withColumn("rows_loaded", rows))
    return union_all(reports).orderBy("platform", "position")


def load_csv_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of all accepted report files, plain or compressed."""
    return csv_files.load_csv_strict(read_table(spark, base_dir, "feed_files"))


# ---------------------------------------------------------------- incremental and streaming


def incremental_fact_upsert(spark: SparkSession, base_dir: str, period: str = "quarter") -> DataFrame:
    """Replays the feeds in loaded_at periods, merging each into the stored fact."""
    run = state_dir(spark, "incremental", base_dir, FEED_TABLES)
    return incremental.incremental_fact_upsert(
        spark, read_feeds(spark, base_dir), f"{run}/fct_ad_performance", f"{run}/progress", period
    )


def _stream_feeds(spark: SparkSession, base_dir: str, job: Callable[..., DataFrame]) -> DataFrame:
    """Runs a streaming job on the landed feeds, from where its last run stopped."""
    run = state_dir(spark, job.__name__, base_dir, FEED_TABLES)
    return job(spark, stream_feeds.table_streams(spark, base_dir), f"{run}/table", f"{run}/checkpoint")


def stream_platform_day_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stream_feeds(spark, base_dir, streaming.stream_platform_day_kpis)


def stream_campaign_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stream_feeds(spark, base_dir, streaming.stream_campaign_spend)


def stream_check_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stream_feeds(spark, base_dir, streaming.stream_check_counts)


def stream_upsert_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stream_feeds(spark, base_dir, streaming.stream_upsert_restatements)


def stream_land_feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    run = state_dir(spark, "stream_land_feed_files", base_dir, ["feed_lines"])
    lines = stream_feeds.table_stream(spark, base_dir, "feed_lines")
    return streaming.stream_land_feed_files(spark, lines, f"{run}/table", f"{run}/checkpoint")


# ---------------------------------------------------------------- budget


def spend_response_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return budget.spend_response_fit(unified(spark, base_dir))


def budget_reallocation(spark: SparkSession, base_dir: str) -> DataFrame:
    return budget.budget_reallocation(budget.spend_response_fit(unified(spark, base_dir)))


def monthly_platform_spend_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each platform's share of each month's spend, with spend, conversions and CPA."""
    return timeseries.monthly_platform_spend_share(unified(spark, base_dir))


def budget_reallocation_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    shared_dir(spark)
    return budget.budget_by_campaign(unified(spark, base_dir))


def kpi_rollup_by_week_and_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.kpi_by_week_and_category(unified(spark, base_dir))


def dim_campaign_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.campaign_history(unified(spark, base_dir, keep=("loaded_at",)))


def reported_vs_final_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return restatements.reported_and_final_kpis(unified(spark, base_dir, keep=("loaded_at",)))


# ---------------------------------------------------------------- campaigns over time


def fact_with_campaign_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaigns.with_campaign_version(unified(spark, base_dir, keep=("loaded_at",)))


def refresh_rollups_by_load(spark: SparkSession, base_dir: str, period: str = "month") -> DataFrame:
    """Merges new loads into the stored daily and campaign rollups and returns them."""
    run = state_dir(spark, "live_rollups", base_dir, FEED_TABLES)
    return live_rollups.refresh_rollups(spark, read_feeds(spark, base_dir), f"{run}/table", f"{run}/progress", period)


def campaign_mart_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaigns that the latest month's loads added or changed in the mart.

    Both versions are stored, each in place of the one before, so only two are kept.
    """
    root = job_dir(spark, "campaign_versions", base_dir)
    loaded = unified(spark, base_dir, keep=("loaded_at",))
    this_month = loaded.select(F.trunc(F.to_date(F.max("loaded_at")), "month")).scalar()
    versions = {"before": loaded.where(F.to_date("loaded_at") < this_month), "now": loaded}
    write_tables(spark, {name: campaigns.campaign_version(rows) for name, rows in versions.items()}, root)
    return campaigns.campaign_changes(spark.read.parquet(f"{root}/before"), spark.read.parquet(f"{root}/now"))


def match_campaigns_across_platforms(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaigns.matching_campaigns(unified(spark, base_dir))


def cpa_change_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.cpa_change_causes(unified(spark, base_dir))


def campaign_spend_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaigns.campaign_spend_levels(unified(spark, base_dir))


def active_ad_groups_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores a summary per platform and month, and answers every range of months from those."""
    path = f"{job_dir(spark, 'active_ad_groups', base_dir)}/sketches"
    write_table(approx.monthly_ad_group_sketches(unified(spark, base_dir)), path)
    return approx.active_ad_groups_by_period(spark.read.parquet(path))


def silent_platforms(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stream_feeds(spark, base_dir, streaming.silent_platforms)
