"""Reference SQL (DuckDB dialect) stating what several queries return.

Each file is named for what it computes and reads the landed tables as views
named ``raw_facebook_ads``, ``raw_google_ads``, ``raw_tiktok_ads``,
``feed_lines`` and ``feed_manifest``.  Files that read the conformed rows use
the relation ``unified``, defined once in ``unified.sql``; ``load_sql``
prepends it.  The test suite runs these statements in DuckDB and compares the
results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

NEEDS_UNIFIED_MARKER = "-- reads: unified"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "unified.sql"
    )


def load_sql(name: str) -> str:
    """The statement for ``name``, self-contained (the unified relation inlined)."""
    body = _read(name)
    if NEEDS_UNIFIED_MARKER not in body:
        return body
    body = body.replace(NEEDS_UNIFIED_MARKER, "").strip()
    head = f"WITH unified AS (\n{_read('unified')}\n)"
    if body[:4].upper() == "WITH":
        return f"{head},\n{body[4:].lstrip()}"
    return f"{head}\n{body}"
