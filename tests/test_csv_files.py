"""CSV files in a folder load exactly like the same lines in a table."""

from __future__ import annotations

import gzip

from adlake.sources import csv_files, csv_lines
from adlake.sources.feeds import FACEBOOK, GOOGLE
from tests.test_csv_lines import CASES, lines_df

GOOGLE_HEADER = ",".join(GOOGLE.raw_names)
# Invented google report: CRLF line ends and a final line feed.
GOOGLE_FILE = GOOGLE_HEADER + "\r\n" + "2024-01-02,g,Search Brand,ga,Exact,100,5,2.00,1,40.00,0.05,0.4,7,0.6\r\n"


def write_cases(root):
    for name, lines in CASES.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines), encoding="utf-8")
    g = root / "google" / "d" / "crlf.csv"
    g.parent.mkdir(parents=True, exist_ok=True)
    g.write_bytes(GOOGLE_FILE.encode("utf-8"))


def test_files_read_as_lines(spark, tmp_path):
    write_cases(tmp_path)
    lines = csv_files.file_records(csv_files.read_upload_files(spark, str(tmp_path)))
    got = {(r["file_name"], r["line_no"]): r["text"] for r in lines.collect()}
    for name, texts in CASES.items():
        for i, t in enumerate(texts, start=1):
            assert got[(name, i)] == t.lstrip("\ufeff")
    assert got[("google/d/crlf.csv", 2)].endswith("0.6\r")
    assert ("google/d/crlf.csv", 3) not in got


def test_folder_loading_matches_line_table_loading(spark, tmp_path):
    write_cases(tmp_path)
    from_files = csv_files.load_feed_files(csv_files.read_upload_files(spark, str(tmp_path)))["facebook"].drop("loaded_at")
    from_table = csv_lines.land_feed_csv(lines_df(spark, CASES), FACEBOOK).drop("loaded_at")
    assert sorted(map(tuple, from_files.collect()), key=lambda t: (t[0], t[1])) == sorted(
        map(tuple, from_table.collect()), key=lambda t: (t[0], t[1])
    )
    google = csv_files.load_feed_files(csv_files.read_upload_files(spark, str(tmp_path)))["google"].collect()
    assert len(google) == 1 and google[0]["search_impression_share"] == 0.6


def test_compressed_files_and_line_breaks_in_text(spark, tmp_path):
    """Invented reports: one with a line break in a name, plain and compressed, and one with an open quote."""
    row = '2024-01-02,1,"Line\none, ""two""",11,y,10,1,2.50,0,5,0.1,8,1.2'
    text = "\ufeff" + ",".join(FACEBOOK.raw_names) + "\r\n" + row + "\r\n" + row
    folder = tmp_path / "facebook" / "d"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_bytes(text.encode())
    (folder / "b.csv.gz").write_bytes(gzip.compress(text.encode()[:40]) + gzip.compress(text.encode()[40:]))
    (folder / "open.csv").write_bytes((text + '\n2024-01-02,1,"open,11,y,10,1,2.50,0,5,0.1,8,1.2').encode())
    rows = csv_files.load_csv_strict(csv_files.read_upload_files(spark, str(tmp_path))).collect()
    assert sorted(r.file_name for r in rows) == ["facebook/d/a.csv"] * 2 + ["facebook/d/b.csv.gz"] * 2
    assert {(r.platform, r.campaign_name, r.ad_group_id, str(r.spend), r.likes) for r in rows} == {
        ("facebook", 'Line\none, "two"', "11", "2.5000", None)
    }


def test_cut_off_and_corrupt_files_are_rejected_whole(spark, tmp_path):
    """Invented reports: a sound file, the same cut in half and one with damaged bytes."""
    row = "2024-01-02,1,some campaign,{},y,10,1,2.50,0,5,0.1,8,1.2"
    text = "\n".join([",".join(FACEBOOK.raw_names), *(row.format(i * 7919 % 10007) for i in range(2000))])
    packed = gzip.compress(text.encode())
    folder = tmp_path / "facebook" / "d"
    folder.mkdir(parents=True)
    (folder / "good.csv.gz").write_bytes(packed + b"\0" * 10)
    (folder / "half.csv.gz").write_bytes(packed[: len(packed) // 2])
    (folder / "damaged.csv.gz").write_bytes(packed[:200] + bytes(b ^ 255 for b in packed[200:220]) + packed[220:])
    files = csv_files.read_upload_files(spark, str(tmp_path))
    assert [tuple(r) for r in csv_files.load_csv_strict(files).groupBy("file_name").count().collect()] == [("facebook/d/good.csv.gz", 2000)]
    bad = csv_lines.quarantine_bad_lines(csv_files.file_records(files)).collect()
    assert {(r.file_name, r.reason) for r in bad} == {
        (f"facebook/d/{name}.csv.gz", "file is incomplete or corrupt") for name in ("half", "damaged")
    }
    assert csv_files.unpacked("empty.csv.gz", b"") is None
