"""Where jobs keep their tables, so that the next run finds them.

A job's folder depends on its name and its input folder only.  Jobs that go on
from where they stopped also remember which input files they have seen: new files
are more input, but a changed or missing one means other data, and the job then
starts afresh in a folder of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from adlake.session import shared_dir
from adlake.sources.feeds import table_path
from adlake.sources.sinks import table_exists

SEEN = "path string, length long, modified timestamp, generation int"


def job_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    """The job's lasting folder for this input folder."""
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/adlake/{name}/{source}"


def state_dir(spark: SparkSession, name: str, base_dir: str, tables: Sequence[str]) -> str:
    """The folder of a job that resumes: the last one, unless input files it has seen were replaced.

    Only the number of the last folder and whether a file is missing reach the driver.
    """
    root = job_dir(spark, name, base_dir)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = reader.load([table_path(base_dir, table) for table in tables]).selectExpr("path", "length", "modificationTime AS modified")
    generation = 0
    if table_exists(spark, f"{root}/seen"):
        seen = spark.read.schema(SEEN).parquet(f"{root}/seen")
        generation = seen.agg(F.max("generation")).first()[0] or 0
        before = seen.where(F.col("generation") == generation)
        generation += not before.join(files, ["path", "length", "modified"], "left_anti").isEmpty()
    files.write.mode("overwrite").parquet(f"{root}/seen/generation={generation}")
    return f"{root}/{generation}"
