"""Small made-up documents, with the odd rows that every operator must take."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba be bor da del fin ga hes ing jo kal la len mo nar or pe quin ra ser tal und ver wes yo zen".split()
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns whose names operators might use themselves.
CLASHING = ("row", "size", "draw", "copies", "spans", "code", "batch", "id", "verdict", "host", "rank", "source_size", "whole")


def prose(seed: int, n_words: int = 60) -> str:
    """Invented words of one to four syllables."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n_words))


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    rows = [(i, text, "en", source, len(text or "")) for i, (text, source) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, DOCUMENTS)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("*", *(f"'own' as {name}" for name in CLASHING))
