"""Structured Streaming over landed feeds and uploaded CSV lines.

Sources are file streams: new Parquet files in a feed's folder are picked up
in arrival order (``maxFilesPerTrigger`` bounds each micro-batch).  Every job
keeps its progress in a checkpoint folder inside the shared folder, so a
restarted job resumes where it stopped; sinks are written by ``foreachBatch``
functions that are idempotent per batch id, so a replayed batch neither loses
nor repeats rows.

The stateful jobs keep only small running aggregates in the state store (per
platform and day, per campaign, per platform and load day); the per-row
current-state job keeps no state at all and merges each micro-batch into a
month-partitioned table instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adlake.sources.feeds import FEEDS, FEEDS_BY_PLATFORM, read_table, table_path


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the rows in the Parquet files at ``path``, in sub-folders too.

    ``path`` may be one file or a folder to which files are added.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def table_stream(spark: SparkSession, base_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    return file_stream(spark, table_path(base_dir, table), read_table(spark, base_dir, table).schema, max_files)


def table_streams(spark: SparkSession, base_dir: str, max_files: int | None = None) -> dict[str, DataFrame]:
    """Streams of the three landed feed tables in base_dir."""
    return {f.platform: file_stream(spark, table_path(base_dir, f.table), f.landing_schema(), max_files) for f in FEEDS}


def folder_streams(spark: SparkSession, folders: Mapping[str, str], max_files: int | None = 1) -> dict[str, DataFrame]:
    """Streams of feeds whose rows arrive as files in one folder per platform."""
    return {p: file_stream(spark, path, FEEDS_BY_PLATFORM[p].landing_schema(), max_files) for p, path in folders.items()}


def run_to_completion(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    name: str | None = None,
) -> None:
    """Processes everything available now in micro-batches, then stops."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def overwrite_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A sink that replaces the table with each batch's complete result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write
