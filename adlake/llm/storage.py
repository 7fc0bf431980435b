"""Cutting lineage: intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.session import run_dir, shared_dir


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the session's checkpoint folder.

    Later steps read the files, also after the executors that wrote them are lost.
    """
    shared_dir(df.sparkSession)  # sets the context's checkpoint folder where it is unset
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``stored``, as a compressed table: for many rows that are read several times."""
    path = run_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_to_all(df: DataFrame, most_rows: int) -> DataFrame:
    """A stored table marked for broadcast while it has up to most_rows rows, else for a merge join.

    Spark judges the other side of the join by the size of its files, and a small file
    can hold millions of rows.  With either mark it is never sent to all in their place.
    """
    return F.broadcast(df) if df.count() <= most_rows else df.hint("merge")
