"""Periodic runs equal those found by trying every period at every place."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from adlake.llm.periodic_runs import find_runs, runs_of_texts
from adlake.llm.queries import repetitions
from tests.llm.texts import documents, prose, with_clashing_columns


def by_hand(text: str | None, least: int = 6, times: int = 4) -> tuple[list[tuple[int, int, int]], str]:
    words = (text or "").encode().split()
    n = len(words)
    found: dict[tuple[int, int], int] = {}
    for period in range(1, n // times + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, times * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    gone = {at for (start, end), period in found.items() for at in range(start + period, end)}
    runs = sorted((start, end - start, period) for (start, end), period in found.items())
    return sorted(runs, key=lambda run: (run[0], run[2])), b" ".join(word for i, word in enumerate(words) if i not in gone).decode()


def made_up_texts() -> list[str | None]:
    """Invented texts: prose, few different words, and planted repetitions of many periods."""
    draw = random.Random(5)
    texts: list[str | None] = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "a b " * 4, "a b " * 3, " x  x " * 9, prose(1, 500)]
    texts += [" ".join(draw.choices("ab", k=draw.randint(1, 90))) for _ in range(300)]
    texts += [" ".join(draw.choices("abc", k=40)) for _ in range(100)]
    for period in range(1, 40):
        unit = " ".join(draw.choices("abcd", k=period))
        texts.append(f"{prose(period, draw.randint(0, 20))} {' '.join([unit] * draw.randint(3, 9))} {unit[: period // 2 * 2]} {prose(99, 5)}")
    texts += ["a a a a a a b " * 6, ("x " * 7 + "y ") * 30, "a b a a b a b a " * 12, texts[-1], texts[-1]]
    return texts


def test_runs_equal_a_search_of_every_period():
    texts = made_up_texts()
    for row, text in zip(runs_of_texts(texts, 6, 4).itertuples(), texts):
        runs, collapsed = by_hand(text)
        assert list(zip(row.starts, row.lengths, row.periods)) == runs, text
        assert row.collapsed == collapsed, text


def test_very_long_texts_and_repeated_rows(spark):
    long = prose(3, 20_000) + " tail" * 300_000
    docs = with_clashing_columns(documents(spark, [long, "a b c " * 5, "a b c " * 5, None]))
    rows = docs.select("doc_id", find_runs("text").alias("found")).orderBy("doc_id").collect()
    assert [(r.found.starts, r.found.lengths, r.found.periods) for r in rows[1:]] == [([0], [15], [3])] * 2 + [([], [], [])]
    assert rows[0].found.lengths[-1] == 300_000 and rows[0].found.collapsed.endswith(" tail")
    assert docs.limit(0).select(find_runs("text")).collect() == []


def test_the_most_repetitive_run_is_chosen_exactly(spark):
    """Made-up texts with several runs: 13/3 beats 17/4 and loses to 9/2; on a tie the first one counts."""
    runs = {"13/3": ("a b c " * 5).split()[:13], "17/4": ("d e f g " * 5).split()[:17], "9/2": ("h i " * 5).split()[:9]}
    texts = [" ".join(runs["17/4"] + ["x"] + runs["13/3"]), " ".join(runs["13/3"] + ["x"] + runs["9/2"]), " ".join(runs["9/2"] + ["x"] + runs["9/2"])]
    rows = repetitions(documents(spark, [*texts, "none"])).orderBy("doc_id").collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows] == [
        (2, 18, 13, 3, 4333), (2, 14, 9, 2, 4500), (2, 0, 9, 2, 4500), (0, None, None, None, None)
    ]
    digest = spark.range(1).select(F.sha2(F.lit("0,9,2\n10,9,2\n").cast("binary"), 256)).first()[0]
    assert rows[2].runs_sha256 == digest and rows[3].runs_sha256 and rows[3].collapsed_sha256
