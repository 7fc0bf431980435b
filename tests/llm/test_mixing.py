from __future__ import annotations

from collections import defaultdict

from adlake.llm.mixing import mix_documents, mix_sizes
from tests.llm.texts import documents, prose, with_clashing_columns


def shared_by_weight(sizes: list[int], weights: list[float], total: float) -> list[float]:
    """The targets worked out turn by turn."""
    targets, full = [0.0] * len(sizes), set()
    while True:
        left = total - sum(2 * sizes[i] for i in full)
        open_ = [i for i in range(len(sizes)) if i not in full]
        for i in open_:
            targets[i] = left * weights[i] / sum(weights[j] for j in open_)
        above = {i for i in open_ if targets[i] > 2 * sizes[i]}
        for i in above:
            targets[i] = 2.0 * sizes[i]
        if not above:
            return targets
        full |= above


def test_each_source_comes_near_its_target(spark):
    names = ["Z", "a", "é", "b", None]
    texts = [prose(i, 5 + i % 90) for i in range(2000)] + [None, "", " "]
    sources = [names[min(i % 9, 4)] for i in range(2003)]
    docs = documents(spark, texts, sources)
    rows = mix_sizes(docs, share=1.5, cycle=(3, 1, 2)).collect()
    assert len(rows) == 2003
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    ordered = ["Z", "a", "b", "é", None]  # by code point, null last
    wanted = shared_by_weight([size[s] for s in ordered], [3, 1, 2, 3, 1], 1.5 * sum(size.values()))
    for source, words in zip(ordered, wanted):
        assert abs(target[source] - words) < 1e-3
        assert abs(taken[source] - words) <= 95  # one document
        assert all(r.source_size == size[source] for r in rows if r.source == source)
    again = mix_sizes(docs.repartition(7), share=1.5, cycle=(3, 1, 2)).collect()
    assert sorted((r.id, r.copies) for r in rows) == sorted((r.id, r.copies) for r in again)


def test_the_mix_repeats_documents_as_planned(spark):
    docs = with_clashing_columns(documents(spark, [prose(i) for i in range(60)] + [prose(0)] * 5))
    copies = {r.id: r.copies for r in mix_sizes(docs).collect()}
    mixed = mix_documents(docs)
    assert mixed.schema == docs.schema
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in copies.items() if n}


def test_empty_tables_and_tables_without_words(spark):
    docs = documents(spark, [None, "", None])
    assert mix_sizes(docs.limit(0)).count() == 0
    assert [(r.size, r.target, r.copies) for r in mix_sizes(docs).collect()] == [(0, 0.0, 0)] * 3
