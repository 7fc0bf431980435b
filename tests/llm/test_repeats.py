"""Both dedup operators on long repeats, against direct versions that look at every window."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from adlake.llm import byte_dedup
from adlake.llm.byte_dedup import drop_repeated_bytes
from adlake.llm.passage_dedup import drop_repeated_passages
from tests.llm.texts import documents, prose, with_clashing_columns


def texts() -> list[str | None]:
    """Copies, near copies, shared passages, periodic texts and odd ones."""
    draw = random.Random(4)
    shared = [prose(100 + i, 40) for i in range(3)]
    made: list[str | None] = [prose(i, 80) for i in range(12)]
    made += [f"{prose(20 + i, 30)} {shared[i % 3]}\n{prose(40 + i, 10)}" for i in range(9)]
    made += [made[0], made[0], f"{made[1]} {made[2]}"]
    words = made[3].split()
    for _ in range(3):
        words[draw.randrange(len(words))] = "changed"
        made.append(" ".join(words))
    return [*made, "a" * 700, "a" * 450, "ab " * 200, "é" * 150, None, "", " \t ", "short", prose(200, 30_000)]


def words_left(all_texts: list[str | None], size: int) -> list[tuple[int, str]]:
    split = [(text or "").encode().split() for text in all_texts]
    first: dict[tuple, int] = {}
    for i, words in enumerate(split):
        for at in range(len(words) - size + 1):
            first.setdefault(tuple(words[at : at + size]), i)
    result = []
    for i, words in enumerate(split):
        gone = {at + k for at in range(len(words) - size + 1) if first[tuple(words[at : at + size])] < i for k in range(size)}
        result.append((len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone).decode()))
    return result


def bytes_left(all_texts: list[str | None], size: int) -> list[tuple[int, int, bytes]]:
    data = [(text or "").encode() for text in all_texts]
    seen: dict[bytes, int] = {}
    for text in data:
        for at in range(len(text) - size + 1):
            seen[text[at : at + size]] = seen.get(text[at : at + size], 0) + 1
    result = []
    for text in data:
        gone = bytearray(len(text))
        for at in range(len(text) - size + 1):
            if seen[text[at : at + size]] > 1:
                gone[at : at + size] = b"\x01" * size
        spans = len([run for run in bytes(gone).split(b"\x00") if run])
        result.append((sum(gone), spans, bytes(b for b, out in zip(text, gone) if not out)))
    return result


def test_passages(spark):
    made = texts()
    docs = with_clashing_columns(documents(spark, made))
    rows = sorted(drop_repeated_passages(docs).collect(), key=lambda r: r.doc_id)
    assert [(r.n_removed, r.kept) for r in rows] == words_left(made, 13)
    assert [r.n_words for r in rows] == [len((text or "").encode().split()) for text in made]
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_bytes(spark):
    made = texts()
    docs = with_clashing_columns(documents(spark, made))
    for size in (200, 65):
        rows = sorted(drop_repeated_bytes(docs, size).collect(), key=lambda r: r.doc_id)
        assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == bytes_left(made, size)
    assert drop_repeated_bytes(docs.limit(0)).count() == 0


def test_rows_with_equal_or_null_ids(spark):
    text = prose(1, 40)
    docs = spark.createDataFrame([(None, text), (7, text), (7, text)], "doc_id long, text string")
    rows = drop_repeated_passages(docs).collect()
    assert sorted(((r.doc_id or 0), r.n_removed) for r in rows) == [(0, 0), (7, 40), (7, 40)]
    assert all(r.n_removed == r.n_bytes for r in drop_repeated_bytes(docs).collect())


def test_a_line_that_every_text_has_costs_each_batch_one_item(spark, monkeypatch):
    """Made-up texts that share a line of 120 bytes, and some of them everything."""
    line = prose(77, 60)[:120]
    made = [f"{prose(300 + i % 90, 50)}\n{line}\n{prose(500 + i % 80, 50)}" for i in range(200)]
    monkeypatch.setattr(byte_dedup, "BATCH_BYTES", 20_000)
    rows = sorted(drop_repeated_bytes(documents(spark, made)).collect(), key=lambda r: r.doc_id)
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == bytes_left(made, 200)
    sent = []
    for part in (made[:100], made[100:]):
        found = byte_dedup.Suffixes(pd.DataFrame({"data": [text.encode() for text in part]}), 200)
        sent.append(byte_dedup.compare_runs(found.digits, found.rests))
        assert len(sent[-1]) == len(set(found.digits.tolist())) < len(found.digits)
    assert len(np.intersect1d(sent[0]["digit"], sent[1]["digit"])) > 0
