"""Strict loading of uploaded CSV report files, record by record.

Uploads arrive as a table of records (file name, number, text); the first one of
each file is its header.  A record is split into fields with a CSV-aware regular
expression: fields may be enclosed in double quotes, where a doubled quote stands
for one quote and commas are text.  Every field is checked against its feed's
column type.  A file loads all or nothing: one bad record rejects the whole file.

Everything is a built-in Spark expression evaluated on the executors.  The only
shuffles are the per-file headers and verdicts, one row per file, joined back to
the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.sources.feeds import FEEDS, FeedSpec

# A comma and the field behind it: quoted text, text that doesn't begin with a quote, or nothing.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)'
# Unquoted fields with this text are NULL.
NULL_TOKENS = ("", "NULL", "null")
BYTE_ORDER_MARK = "﻿"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
ERROR_WORDS = {"date": "not a valid yyyy-mm-dd date", "bigint": "count is not a whole number"}
RECORD_COLUMNS = ("line_id", "file_name", "line_no", "text", "received_at")


def platform_of(file_name: Column | str = "file_name") -> Column:
    """The feed a file belongs to: the file name up to its first '/'."""
    return F.substring_index(file_name, "/", 1)


def clean_record(text: Column, line_no: Column) -> Column:
    """The record without a file's leading byte-order mark and a trailing carriage return."""
    unmarked = F.when((line_no == 1) & text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(text)
    return F.when(unmarked.endswith("\r"), F.left(unmarked, F.length(unmarked) - 1)).otherwise(unmarked)


def raw_fields(clean: Column) -> Column:
    """The record's fields as written (quotes included)."""
    return F.regexp_extract_all(F.concat(F.lit(","), clean), F.lit(FIELD_PATTERN), F.lit(1))


def field_value(raw: Column) -> Column:
    """A field's text: quotes removed and unescaped; unquoted NULL tokens are NULL."""
    unquoted = F.replace(F.substr(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(raw.startswith('"'), unquoted).when(~raw.isin(*NULL_TOKENS), raw)


def typed(value: Column, type_name: str) -> Column:
    """A field's value in its column's type, NULL if it has none."""
    if type_name == "string":
        return value
    if type_name == "date":
        return F.when(value.rlike(DATE_PATTERN), F.try_to_date(value, "yyyy-MM-dd"))
    number = F.when(value.rlike(NUMBER_PATTERN), value)
    if type_name == "bigint":
        exact = number.try_cast("decimal(38,10)")
        return F.when(exact == F.floor(exact), exact).try_cast("bigint")
    return number.try_cast(type_name)


def _columns_of_feed(feeds: Sequence[FeedSpec]) -> Column:
    """The (name, type) of every column of the feed named by ``feed``; NULL for an unknown feed."""
    listed = F.lit(None)
    for spec in feeds:
        columns = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(kind).alias("type")) for name, kind in spec.columns))
        listed = F.when(F.col("feed") == spec.platform, columns).otherwise(listed)
    return listed


def _field_error(value: Column, column: Column, types: Sequence[str]) -> Column:
    """What is wrong with a field, NULL if nothing is."""
    error = F.lit(None).cast("string")
    for kind in types:
        words = ERROR_WORDS.get(kind, "number does not parse")
        broken = (column["type"] == kind) & value.isNotNull() & typed(value, kind).isNull()
        error = F.when(broken, F.format_string(f"%s: {words} (%s)", column["name"], value)).otherwise(error)
    return error


def judge_records(records: DataFrame, feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """Every data record with its field ``values`` and the ``reason`` it is bad (NULL when good).

    One pass serves all feeds: the field checks are written once and applied to
    (value, column) pairs, so the generated code doesn't grow with the columns.
    A record without text stands for a file that can't be read.
    """
    keep = [c for c in RECORD_COLUMNS if c in records.columns]
    split = (
        records.withColumn("clean", clean_record(F.col("text"), F.col("line_no")))
        .withColumn("raw", raw_fields(F.col("clean")))
        .select(*keep, "raw", (F.array_join("raw", ",") == F.col("clean")).alias("well_formed"), F.col("text").isNull().alias("unreadable"))
    )
    headers = split.where("line_no = 1").groupBy("file_name").agg(F.max(F.size("raw")).alias("expected"))
    data = (
        split.where("line_no > 1")
        .join(headers, "file_name", "left")
        .withColumn("feed", platform_of())
        .withColumn("columns", _columns_of_feed(feeds))
        .withColumn("values", F.transform("raw", field_value))
    )
    types = sorted({kind for spec in feeds for _, kind in spec.columns} - {"string"})
    errors = F.concat_ws("; ", F.zip_with("values", "columns", lambda value, column: _field_error(value, column, types)))
    n, expected = F.size("raw"), F.col("expected")
    reason = (
        F.when(F.col("columns").isNull(), "unknown feed")
        .when(F.col("unreadable"), "file is incomplete or corrupt")
        .when(expected.isNull(), "file has no header line")
        .when(~F.col("well_formed"), "malformed quoting")
        .when(n != expected, F.format_string("has %d fields, header has %d", n, expected))
        .when(n != F.size("columns"), F.format_string("has %d fields, feed has %d columns", n, F.size("columns")))
        .otherwise(F.nullif(errors, F.lit("")))
    )
    return data.select(*keep, "feed", "values", reason.alias("reason"))


def accepted_records(judged: DataFrame) -> DataFrame:
    """The judged records of all files without a bad one."""
    rejected = judged.where("reason is not null").select("file_name").distinct()
    return judged.join(rejected, "file_name", "left_anti")


def typed_columns(spec: FeedSpec) -> list[Column]:
    """The feed's raw columns from the ``values`` of its good records."""
    return [typed(F.get("values", F.lit(i)), kind).alias(name) for i, (name, kind) in enumerate(spec.columns)]


def of_feed(records: DataFrame, spec: FeedSpec) -> DataFrame:
    return records.where(F.col("file_name").startswith(f"{spec.platform}/"))


def typed_rows(judged: DataFrame, spec: FeedSpec, loaded_at: Column | None = None) -> DataFrame:
    """Typed rows of the feed's accepted files (a file with any bad line is rejected)."""
    good = accepted_records(of_feed(judged, spec))
    # Load times are zone-free wall-clock times, like those of the landed tables.
    stamp = loaded_at if loaded_at is not None else F.localtimestamp()
    line_no = F.col("line_no").cast("int").alias("line_no")
    return good.select("file_name", line_no, *typed_columns(spec), stamp.cast("timestamp_ntz").alias("loaded_at"))


def land_feed_csv(lines: DataFrame, spec: FeedSpec, loaded_at: Column | None = None) -> DataFrame:
    """Judges the feed's lines and types those of its accepted files.

    Both the rows and the rejected files come from the judged lines, so on large
    uploads store those first and take ``typed_rows`` of them.
    """
    return typed_rows(judge_records(of_feed(lines, spec), (spec,)), spec, loaded_at)


def feed_file_load_report(lines: DataFrame, feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """Per uploaded file: platform, data rows, bad rows and whether it is accepted."""
    files = lines.select("file_name").distinct()
    verdicts = judge_records(lines, feeds).groupBy("file_name").agg(
        F.count("*").alias("data_rows"), F.count_if(F.col("reason").isNotNull()).alias("bad_rows")
    )
    data_rows, bad_rows = (F.coalesce(c, F.lit(0)).cast("long") for c in ("data_rows", "bad_rows"))
    return files.join(verdicts, "file_name", "left").select(
        "file_name",
        platform_of().alias("platform"),
        data_rows.alias("data_rows"),
        bad_rows.alias("bad_rows"),
        (bad_rows == 0).alias("accepted"),
    )


def bad_lines(judged: DataFrame) -> DataFrame:
    bad = judged.where(F.col("reason").isNotNull())
    return bad.select("line_id", "file_name", F.col("line_no").cast("int").alias("line_no"), "text", "reason")


def quarantine_bad_lines(lines: DataFrame, feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """Every data line that cannot be loaded, with the reason in words."""
    return bad_lines(judge_records(lines, feeds))


def reconcile_load_counts(manifest: DataFrame, lines: DataFrame, feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """Announced uploads against the rows delivered and loaded, per file."""
    report = feed_file_load_report(lines, feeds)
    announced = manifest.select("file_name", F.col("expected_rows").cast("long").alias("expected_rows"))
    both = announced.join(report, "file_name", "full_outer")
    loaded = F.when(F.col("data_rows").isNull(), F.lit(None)).when(F.col("accepted"), F.col("data_rows")).otherwise(F.lit(0))
    return both.select(
        "file_name",
        "expected_rows",
        F.col("data_rows").alias("delivered_rows"),
        loaded.cast("long").alias("loaded_rows"),
        F.coalesce(F.col("expected_rows") == loaded, F.lit(False)).alias("matches"),
    )


# ---------------------------------------------------------------- inferred loading

# Numbers that come back unchanged from a bigint or double; anything else, such
# as an id with leading zeros or of twenty digits, stays text.
WHOLE_PATTERN = r"^(0|-?[1-9]\d{0,17})$"
DECIMAL_PATTERN = r"^-?(0|[1-9]\d{0,14})(\.\d+)?([eE][+-]?\d{1,2})?$"


def infer_column_types(lines: DataFrame, spec: FeedSpec, pinned: dict[str, str] | None = None) -> DataFrame:
    """Infers each column's type from the good lines: bigint, else double, else string.

    One distributed aggregation decides, per column, whether every non-NULL
    value is a whole number or a number; ``pinned`` columns keep their type.
    Returns (platform, position, column_name, inferred_type) in file order.
    """
    pinned = {"date": "date"} if pinned is None else pinned
    good = judge_records(of_feed(lines, spec), (spec,)).where("reason is null")
    per_column = good.select(F.posexplode("values").alias("position", "value")).groupBy("position").agg(
        F.bool_and(F.col("value").rlike(WHOLE_PATTERN)).alias("whole"), F.bool_and(F.col("value").rlike(DECIMAL_PATTERN)).alias("number")
    )
    names = F.array(*(F.lit(name) for name in spec.raw_names))
    kind = F.when(F.col("whole"), "bigint").when(F.col("number"), "double").otherwise("string")
    for name, pinned_type in pinned.items():
        kind = F.when(F.col("column_name") == name, pinned_type).otherwise(kind)
    named = per_column.withColumn("column_name", F.get(names, F.col("position")))
    return named.select(F.lit(spec.platform).alias("platform"), "position", "column_name", kind.alias("inferred_type"))


def load_csv_inferred(lines: DataFrame, spec: FeedSpec, types: dict[str, str]) -> DataFrame:
    """The feed's good lines, typed with the given (inferred) types."""
    good = judge_records(of_feed(lines, spec), (spec,)).where("reason is null")
    columns = [typed(F.get("values", F.lit(i)), types.get(name, "string")).alias(name) for i, name in enumerate(spec.raw_names)]
    return good.select("file_name", F.col("line_no").cast("int").alias("line_no"), *columns)
