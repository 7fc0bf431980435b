"""Landing tables, exports and row-count reconciliation."""

from __future__ import annotations

from adlake.operators.audits import load_row_counts
from adlake.sources.sinks import export_csv, land_raw, read_csv_export
from tests.fixtures import feeds


def test_land_raw_and_row_counts(spark, tmp_path):
    raw = feeds(spark)
    report = {r["table"]: r["row_count"] for r in land_raw(spark, raw, str(tmp_path)).collect()}
    assert report == {"raw_facebook_ads": 2, "raw_google_ads": 2, "raw_tiktok_ads": 1}
    counts = {r["feed"]: (r["loaded_rows"], r["expected_rows"], r["matches"]) for r in load_row_counts(raw, {"facebook": 2, "google": 3}).collect()}
    assert counts == {"facebook": (2, 2, True), "google": (2, 3, False), "tiktok": (1, None, False)}


def test_text_is_exported_exactly(spark, tmp_path):
    """Made-up names with everything that CSV has trouble with."""
    names = [" padded ", "  ", "a, b", 'say "hi"', "two\nlines", 'all, of "it"\n', "", None, "é漢", "\\", "NULL"]
    table = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    written = export_csv(spark, {"names": table}, str(tmp_path)).collect()
    assert [(r["mart"], r["rows_written"]) for r in written] == [("names", len(names))]
    back = {r["id"]: r["name"] for r in read_csv_export(spark, str(tmp_path / "names"), table.schema).collect()}
    assert back == dict(enumerate(names))
