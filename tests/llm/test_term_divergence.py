"""The source audit equals a direct computation over made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from adlake.llm import term_divergence
from adlake.llm.term_divergence import source_divergence
from tests.llm.texts import DOCUMENTS, prose, with_clashing_columns


def by_hand(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, having = {}, {}
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(str.maketrans(term_divergence.CAPITALS, term_divergence.SMALL)) for t in re.findall(term_divergence.TERM, text or "")]
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        having.setdefault(lang, Counter()).update(set(terms))
    result = set()
    for lang, of_source in counts.items():
        kept = [term for term, n in having[lang].items() if n >= least]

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 5) // (total + 5 * len(kept)) for term in kept}

        whole = shares(sum(of_source.values(), Counter()))
        own = {source: shares(count) for source, count in of_source.items()}
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode(), other) for other, q in own.items() if other != source]
            typical = [(whole[t] - p[t], t.encode(), t) for t in kept if of_source[source][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(typical)[:top])):
                result |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return result


def made_up_rows() -> list[tuple]:
    draw = random.Random(2)
    marks = ["", ",", ".", "!", "-", "2024"]
    rows = []
    for i in range(400):
        words = [w + draw.choice(marks) for w in prose(i % 150, draw.randint(0, 60)).split()]
        words += [draw.choice(["Été", "été", "it's", "IT", "it,", "(it)", " x", "x-x-X", "日本 語"]) for _ in range(5)]
        rows.append((i, " \n".join(words), draw.choice(["en", "en", "fr", None]), draw.choice(["a", "a", "a", "b", "B", "é", "", None]), 0))
    odd = [(401, None, "en", "silent", 0), (402, "", "lonely", "one", 0), (403, "rare words", "few", "one", 0), (404, None, "few", "two", 0), rows[0], rows[0]]
    return rows + odd


def test_divergence_equals_a_direct_computation(spark, monkeypatch):
    rows = made_up_rows()
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS)).repartition(5)
    want = by_hand(rows, 8, 10)
    assert {tuple(r) for r in source_divergence(docs, least=8, top=10).collect()} == want
    # Many small blocks of terms and tiles of sources, and no terms sent to all, give the same.
    monkeypatch.setattr(term_divergence, "TERMS_AT_ONCE", 7)
    monkeypatch.setattr(term_divergence, "SOURCES_AT_ONCE", 3)
    monkeypatch.setattr(term_divergence, "TERMS_TO_ALL", 0)
    assert {tuple(r) for r in source_divergence(docs, least=8, top=10).collect()} == want


def test_terms_are_never_sent_to_all(spark, monkeypatch):
    """However small their files are: only tables counted as small may be."""
    joined = []
    real = term_divergence.source_distances
    monkeypatch.setattr(term_divergence, "source_distances", lambda shares, groups: joined.append(shares) or real(shares, groups))
    docs = spark.createDataFrame(made_up_rows(), DOCUMENTS)
    for most, join in ((50_000, "BroadcastHashJoin"), (0, "SortMergeJoin")):  # with the confirmed terms, and with the groups
        monkeypatch.setattr(term_divergence, "ROWS_TO_ALL", most)
        source_divergence(docs, least=8, top=10)
        plan = joined.pop()._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("Join [") == plan.count(f"{join} [") == 2, plan
        assert "BuildLeft" not in plan


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], DOCUMENTS)).collect() == []
