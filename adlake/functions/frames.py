"""Helpers for combining DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

#: Rows that one task groups.  Where nearly every row has a key of its own, a task holds about as many groups.
ROWS_PER_TASK = 250_000


def dealt_by_key(rows: DataFrame, columns: Sequence[str], n_rows: int) -> DataFrame:
    """The rows dealt by key to as many tasks as they need, to be grouped there.

    For keys that few rows share.  Grouping those before the shuffle would only hold
    almost every row of a file in memory.
    """
    return rows.repartition(n_rows // ROWS_PER_TASK + 1, *columns)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of frames with the same columns, matched by name.

    Written as one SQL statement, so Spark analyses the combined plan once
    instead of once per pairwise union.
    """
    frames = list(frames)
    if len(frames) == 1:
        return frames[0]
    cols = ", ".join(f"`{c}`" for c in frames[0].columns)
    names = {f"part{i}": df for i, df in enumerate(frames)}
    query = " UNION ALL ".join(f"SELECT {cols} FROM {{{n}}}" for n in names)
    return frames[0].sparkSession.sql(query, **names)

