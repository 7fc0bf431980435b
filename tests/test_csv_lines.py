"""Strict CSV landing: edge cases, and agreement with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F

from adlake.sources import csv_lines
from adlake.sources.feeds import FACEBOOK, FEEDS, FEEDS_BY_PLATFORM
from tests.conftest import data_root

HEADER = ",".join(FACEBOOK.raw_names)
# Invented upload lines, one file per case.
CASES = {
    "facebook/d/good.csv": ['﻿' + HEADER, '2024-01-02,1,"Brand, ""Q1""",11,NULL,10,1,2.50,0,5,0.1,8,1.25\r', '2024-01-03,1,,11,null,0,0,0,0,,,0,'],
    "facebook/d/short.csv": [HEADER, "2024-01-02,1,x,11,y,10,1,2.50,0,5,0.1,8"],
    "facebook/d/baddate.csv": [HEADER, "03/14/2024,1,x,11,y,10,1,2.50,0,5,0.1,8,1.2"],
    "facebook/d/frac.csv": [HEADER, "2024-01-02,1,x,11,y,10.5,1,2.50,0,5,0.1,8,1.2"],
    "facebook/d/na.csv": [HEADER, "2024-01-02,1,x,11,y,10,N/A,2.50,0,5,0.1,8,1.2"],
    "facebook/d/feb30.csv": [HEADER, "2024-02-30,1,x,11,y,10,1,2.50,0,5,0.1,8,1.2"],
    "facebook/d/quotedtoken.csv": [HEADER, '2024-01-02,1,"NULL",11,"",10,1,2.50,0,5,0.1,8,1.2'],
}


def lines_df(spark, cases):
    rows = []
    i = 0
    for name, lines in cases.items():
        for n, text in enumerate(lines, start=1):
            rows.append((i, name, n, text, dt.datetime(2024, 1, 3)))
            i += 1
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, text string, received_at timestamp")


def test_edge_cases(spark):
    lines = lines_df(spark, CASES)
    report = {r["file_name"]: (r["data_rows"], r["bad_rows"]) for r in csv_lines.feed_file_load_report(lines).collect()}
    assert report["facebook/d/good.csv"] == (2, 0)
    assert report["facebook/d/quotedtoken.csv"] == (1, 0)
    for bad in ("short", "baddate", "frac", "na", "feb30"):
        assert report[f"facebook/d/{bad}.csv"] == (1, 1), bad
    landed = csv_lines.land_feed_csv(lines, FACEBOOK).orderBy("file_name", "line_no").collect()
    assert {r["file_name"] for r in landed} == {"facebook/d/good.csv", "facebook/d/quotedtoken.csv"}
    first = [r for r in landed if r["file_name"] == "facebook/d/good.csv" and r["line_no"] == 2][0]
    assert first["campaign_name"] == 'Brand, "Q1"' and first["ad_set_name"] is None
    assert first["spend"] == Decimal("2.5000") and first["frequency"] == 1.25
    second = [r for r in landed if r["file_name"] == "facebook/d/good.csv" and r["line_no"] == 3][0]
    assert second["campaign_name"] is None and second["ad_set_name"] is None and second["frequency"] is None
    quoted = [r for r in landed if r["file_name"] == "facebook/d/quotedtoken.csv"][0]
    assert quoted["campaign_name"] == "NULL" and quoted["ad_set_name"] == ""


NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def python_line_is_bad(text: str, header_fields: int, types: list[str]) -> bool:
    """An independent judgement of one data line with the csv module."""
    text = text.lstrip("﻿")
    if text.endswith("\r"):
        text = text[:-1]
    fields = next(csv.reader([text])) if text else []
    if len(fields) != header_fields or len(fields) != len(types):
        return True
    quoted = [False] * len(fields)
    pos = 0
    for i, f in enumerate(fields):
        quoted[i] = text[pos:pos + 1] == '"'
        if quoted[i]:
            pos += 2 + len(f) + f.count('"')
        else:
            pos += len(f)
        pos += 1
    for f, q, t in zip(fields, quoted, types):
        if not q and f in ("", "NULL", "null"):
            continue
        if t == "date":
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", f):
                return True
            try:
                dt.date.fromisoformat(f)
            except ValueError:
                return True
        elif t == "bigint":
            if not NUMBER.match(f):
                return True
            try:
                v = Decimal(f)
            except InvalidOperation:
                return True
            if v != v.to_integral_value():
                return True
        elif t != "string":
            if not NUMBER.match(f):
                return True
    return False


def test_load_report_matches_python_csv(spark):
    base = os.path.join(data_root(), "sf0.01")
    lines = spark.read.parquet(os.path.join(base, "feed_lines.parquet"))
    got = {r["file_name"]: (r["data_rows"], r["bad_rows"]) for r in csv_lines.feed_file_load_report(lines).collect()}
    rows = lines.orderBy("file_name", "line_no").collect()
    headers = {}
    for r in rows:
        if r["line_no"] == 1:
            t = r["text"].lstrip("﻿").rstrip("\r")
            headers[r["file_name"]] = len(next(csv.reader([t])))
    want: dict[str, list[int]] = {}
    for r in rows:
        entry = want.setdefault(r["file_name"], [0, 0])
        if r["line_no"] == 1:
            continue
        spec = FEEDS_BY_PLATFORM[r["file_name"].split("/")[0]]
        entry[0] += 1
        entry[1] += python_line_is_bad(r["text"], headers[r["file_name"]], [t for _, t in spec.columns])
    assert got == {k: tuple(v) for k, v in want.items()}


def test_empty_fields_and_open_quotes_in_every_feed(spark):
    """Made-up lines: empty fields anywhere are NULL, a quote that isn't closed makes the line bad."""
    cases = {}
    for spec in FEEDS:
        header, width = ",".join(spec.raw_names), len(spec.columns)
        cases[f"{spec.platform}/d/empty.csv"] = [header, "," * (width - 1), ",,," + " x " + "," * (width - 4), '""' + "," * (width - 2) + ","]
        cases[f"{spec.platform}/d/open.csv"] = [header, '2024-01-02,1,"Brand' + "," * (width - 3)]
        cases[f"{spec.platform}/d/tail.csv"] = [header, '2024-01-02,1,"Brand"x' + "," * (width - 3)]
    lines = lines_df(spark, cases)
    bad = {(r.file_name, r.line_no): r.reason for r in csv_lines.quarantine_bad_lines(lines).collect()}
    for spec in FEEDS:
        p = spec.platform
        assert {k: v for k, v in bad.items() if k[0].startswith(p)} == {
            (f"{p}/d/empty.csv", 4): "date: not a valid yyyy-mm-dd date ()",
            (f"{p}/d/open.csv", 2): "malformed quoting",
            (f"{p}/d/tail.csv", 2): "malformed quoting",
        }
        good = lines.where(F.col("line_no") < 4)
        landed = csv_lines.land_feed_csv(good, spec).orderBy("line_no").collect()
        assert [tuple(r)[2:-1] for r in landed] == [(None,) * len(spec.columns), (None,) * 3 + (" x ",) + (None,) * (len(spec.columns) - 4)]


def test_announced_uploads_are_reconciled(spark):
    lines = lines_df(spark, CASES)
    manifest = spark.createDataFrame(
        [("facebook/d/good.csv", 2), ("facebook/d/na.csv", 1), ("facebook/d/never.csv", 5), ("facebook/d/short.csv", None)],
        "file_name string, expected_rows bigint",
    )
    rows = {r.file_name: tuple(r)[1:] for r in csv_lines.reconcile_load_counts(manifest, lines).collect()}
    assert rows["facebook/d/good.csv"] == (2, 2, 2, True)
    assert rows["facebook/d/na.csv"] == (1, 1, 0, False)
    assert rows["facebook/d/never.csv"] == (5, None, None, False)
    assert rows["facebook/d/short.csv"] == (None, 1, 0, False)
    assert rows["facebook/d/quotedtoken.csv"] == (None, 1, 1, False)


def test_inference_changes_no_value(spark):
    """Made-up lines with ids that are no numbers: too long, or with leading zeros; bad lines don't count."""
    row = "2024-01-02,{},x,{},y,10,1,{},0,5,0.1,8,1.2"
    texts = [row.format("12345678901234567890123", "0042", "2.50"), row.format("7", "42", "3"), "2024-01-02,1,x,11,y,N/A,1,2,0,5,0.1,8,1"]
    lines = lines_df(spark, {"facebook/d/a.csv": [HEADER, *texts]})
    types = {r.column_name: r.inferred_type for r in csv_lines.infer_column_types(lines, FACEBOOK).collect()}
    assert (types["campaign_id"], types["ad_set_id"], types["impressions"], types["spend"]) == ("string", "string", "bigint", "double")
    assert types["date"] == "date"
    first, second = csv_lines.load_csv_inferred(lines, FACEBOOK, types).orderBy("line_no").collect()
    assert (first.campaign_id, first.ad_set_id, first.impressions, first.spend) == ("12345678901234567890123", "0042", 10, 2.5)
    assert (second.campaign_id, second.date) == ("7", dt.date(2024, 1, 2))
