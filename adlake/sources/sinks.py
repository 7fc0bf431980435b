"""Sinks: stored tables and CSV exports.

Both are written by the executors in parallel (a folder of part files per
table); nothing is funnelled through the driver.  Row counts of exports are taken
by the write itself, those of tables from what was written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adlake.functions.frames import union_all
from adlake.session import shared_dir


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the session's checkpoint folder."""
    shared_dir(df.sparkSession)  # sets the context's checkpoint folder where it is unset
    return df.checkpoint()


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replaces the Parquet table at ``path`` with ``df``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def count_written(readers: Mapping[str, DataFrame], name_col: str, count_col: str) -> DataFrame:
    """Row counts of written tables, all counted in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias(count_col)).select(F.lit(name).alias(name_col), count_col)
        for name, df in readers.items()
    ]
    return union_all(parts)


def run_concurrently(actions: Mapping[str, Callable[[], None]], workers: int) -> None:
    """Runs independent Spark actions from a few threads, so small jobs share the cluster.

    The first failure is raised after all submitted actions have finished.
    """
    if workers <= 1 or len(actions) <= 1:
        for act in actions.values():
            act()
        return
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(act) for act in actions.values()]
        for f in futures:
            f.result()


def write_tables(spark: SparkSession, tables: Mapping[str, DataFrame], target: str, workers: int = 4) -> DataFrame:
    """Writes each table to ``target/<name>`` and returns (mart, row_count) as written.

    Independent tables are written by up to ``workers`` concurrent jobs.
    """
    paths = {name: f"{target.rstrip('/')}/{name}" for name in tables}
    run_concurrently({n: (lambda n=n: write_table(tables[n], paths[n])) for n in tables}, workers)
    counts = count_written({n: spark.read.parquet(p) for n, p in paths.items()}, "mart", "row_count").collect()
    return spark.createDataFrame([tuple(r) for r in counts], "mart string, row_count bigint")


def land_raw(spark: SparkSession, landed: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Creates or replaces the landing tables (one per feed, named by the feed spec) under ``target``."""
    from adlake.sources.feeds import FEEDS_BY_PLATFORM

    tables = {FEEDS_BY_PLATFORM[p].table: df for p, df in landed.items()}
    return write_tables(spark, tables, target).withColumnRenamed("mart", "table")


# Text is written and read exactly: outer spaces and line breaks are part of it.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(
    spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str, single_file: bool = False, workers: int = 4
) -> DataFrame:
    """Writes each table as headed CSV under ``out_dir/<name>`` and returns (mart, rows_written).

    Text is quoted with '"' where needed (doubled quotes inside), NULL is an
    empty field, and there is no index column.  ``single_file`` coalesces to
    one part file, which only suits small tables.
    """
    written = {name: Observation() for name in tables}

    def write(name: str) -> None:
        out = tables[name].coalesce(1) if single_file else tables[name]
        out = out.observe(written[name], F.count("*").alias("rows"))
        out.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{out_dir.rstrip('/')}/{name}")

    run_concurrently({n: (lambda n=n: write(n)) for n in tables}, workers)
    return spark.createDataFrame([(name, rows.get["rows"]) for name, rows in written.items()], "mart string, rows_written bigint")


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads an export back with the table's schema.

    An empty field becomes a mark that no text contains, and so NULL; quoted empty text stays.
    """
    options = CSV_OPTIONS | {"emptyValue": "", "nullValue": "\x00", "multiLine": "true"}
    return spark.read.options(**options).schema(schema).csv(path)
