"""Uploaded CSV files, plain or gzip-compressed, as a table of records.

The strict loaders in ``adlake.sources.csv_lines`` work on records (file name,
number, text).  Here a table of files (name and content) is cut into records: a
line break within double quotes is text.  Each file is unpacked and cut by one
task, since neither a compressed nor a quoted file can be entered in the middle,
but its records leave the task in batches, so no file's records are held at once.

File names are kept relative to the folder, so a layout of
``<folder>/<platform>/<report day>/<name>.csv`` yields names starting with the
platform, which is how the loaders tell the feeds apart.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.frames import union_all
from adlake.sources import csv_lines
from adlake.sources.feeds import FEEDS, UNIFIED_COLUMNS, FeedSpec
from adlake.sources.sinks import stored

# Fields in double quotes (only a field's first character opens them), other fields, and commas.
RECORD = re.compile(r'(?:(?<![^,\n])"[^"]*+(?:""[^"]*+)*+"|[^,\n]++|,)*+')
RECORDS_AT_ONCE = 20_000
RECORD_TYPE = "file_name string, line_no int, text string, received_at timestamp"


def _local_path(uri):
    """A file URI or path without its scheme (file:/x, file:///x and /x all become /x)."""
    return F.regexp_replace(uri, r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?(?=/)", "")


def read_upload_files(spark: SparkSession, folder: str, pattern: str = "*.{csv,csv.gz}") -> DataFrame:
    """The files under ``folder`` (recursively): file_name, relative to it, content and uploaded_at."""
    root = folder.rstrip("/")
    if "://" not in root and not root.startswith("/") and ":" not in root.split("/")[0]:
        root = os.path.abspath(root)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(root)
    name = F.substr(_local_path(F.col("path")), F.length(_local_path(F.lit(root))) + 2)
    return files.select(name.alias("file_name"), "content", F.col("modificationTime").alias("uploaded_at"))


def unpacked(name: str, content: bytes) -> str | None:
    """The file's text, None if it is a gzip file that is cut off or corrupt.

    A gzip file may hold several members, one after the other, and end in zeros.
    """
    if not name.endswith(".gz"):
        return content.decode("utf-8", "replace")
    parts = []
    while content or not parts:
        member = zlib.decompressobj(wbits=31)
        try:
            parts.append(member.decompress(content))
        except zlib.error:
            return None
        if not member.eof:
            return None
        content = member.unused_data.lstrip(b"\0")
    return b"".join(parts).decode("utf-8", "replace")


def cut_records(text: str) -> Iterator[str]:
    """The records of a file; a final line feed ends the last one."""
    at = 1 if text.startswith(csv_lines.BYTE_ORDER_MARK) else 0
    while at < len(text):
        found = RECORD.match(text, at)
        yield found[0]
        at = found.end() + 1


def file_records(files: DataFrame) -> DataFrame:
    """All records of a table of files: file_name, line_no (from 1), text and received_at.

    A file that can't be unpacked gives one data record without text.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content, received in zip(batch["file_name"], batch["content"], batch["received_at"]):
                whole = unpacked(name, content)
                rows = [(name, 2, None, received)] if whole is None else []
                for number, text in enumerate(cut_records(whole or ""), 1):
                    rows.append((name, number, text, received))
                    if len(rows) == RECORDS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=["file_name", "line_no", "text", "received_at"])
                        rows = []
                yield pd.DataFrame(rows, columns=["file_name", "line_no", "text", "received_at"])

    received = F.col("uploaded_at").cast("timestamp").alias("received_at")
    records = files.select("file_name", "content", received).mapInPandas(cut, RECORD_TYPE)
    return records.select(F.xxhash64("file_name", "line_no").alias("line_id"), "*")


def load_feed_files(files: DataFrame, feeds: tuple[FeedSpec, ...] = FEEDS) -> dict[str, DataFrame]:
    """Typed rows of each feed's accepted files by platform, by the rules of the line-table loader.

    Records and verdicts are stored, so each file is unpacked and judged once.
    """
    judged = stored(csv_lines.judge_records(stored(file_records(files)), feeds))
    return {spec.platform: csv_lines.typed_rows(judged, spec) for spec in feeds}


def load_csv_strict(files: DataFrame, feeds: tuple[FeedSpec, ...] = FEEDS) -> DataFrame:
    """Accepted rows of all feeds in the unified columns, with their file_name; money stays exact."""
    loaded = load_feed_files(files, feeds)
    parts = []
    for spec in feeds:
        rows = loaded[spec.platform]
        own = {spec.renames.get(name, name): name for name in spec.raw_names if name not in spec.dropped}
        money = {"spend", "conversion_value"}
        columns = [
            (F.lit(spec.platform) if name == "platform" else F.col(own[name]) if name in own else F.lit(None))
            .cast("decimal(18,4)" if name in money else kind)
            .alias(name)
            for name, kind in UNIFIED_COLUMNS
        ]
        parts.append(rows.select("file_name", *columns))
    return union_all(parts)
