from __future__ import annotations

import numpy as np
import xxhash

from adlake.llm import simhash_dedup
from adlake.llm.simhash_dedup import drop_near_duplicates, link_codes, near_duplicate_groups, simhash
from tests.llm.texts import documents, prose, with_clashing_columns


def groups_by_brute_force(codes: list[int], max_bits: int) -> list[int]:
    """For each code, the place of the first code that it reaches."""
    group = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            low = min(group[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= max_bits)
            changed |= low < group[i]
            group[i] = min(group[i], low)
    return group


def test_fingerprint_by_definition():
    text = "The quick\tbrown FOX jumps  over É the lazy dog"
    words = "the quick brown fox jumps over É the lazy dog".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    bits = [2 * sum(h >> b & 1 for h in hashes) > len(hashes) for b in range(64)]
    assert simhash(text) == sum(1 << b for b, on in enumerate(bits) if on)
    assert simhash("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash(None) == simhash("") == simhash(" \n") == 0


def test_index_links_what_brute_force_links():
    draw = np.random.default_rng(3)
    codes = draw.integers(0, 2**64, 40, dtype=np.uint64)
    for _ in range(3):
        codes = np.r_[codes, codes ^ (np.uint64(1) << draw.integers(0, 64, len(codes)).astype(np.uint64))]
    codes = np.unique(np.r_[codes, np.uint64(0)])
    for max_bits in (1, 4):
        wanted = groups_by_brute_force(codes.tolist(), max_bits)
        first = dict(zip(*(side.tolist() for side in link_codes(codes, max_bits))))
        found = [first.get(code, code) for code in codes.tolist()]
        assert len(set(zip(wanted, found))) == len(set(wanted)) == len(set(found))


def test_groups_of_documents(spark):
    texts = [prose(i, 400) for i in range(40)]
    texts += [text + " end" for text in texts[:20]] + [texts[0]] * 30 + [None, "", " "]
    docs = with_clashing_columns(documents(spark, texts))
    rows = sorted(near_duplicate_groups(docs).collect(), key=lambda r: r.doc_id)
    codes = [simhash(text) for text in texts]
    assert [r.fingerprint % 2**64 for r in rows] == codes
    assert [r.component_id for r in rows] == groups_by_brute_force(codes, 4)
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in rows}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_large_groups_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "BLOCK_SIZE", 5)
    texts = [f"{prose(1, 400)} end{i}" for i in range(40)] + [prose(i, 400) for i in range(2, 12)]
    rows = sorted(near_duplicate_groups(documents(spark, texts)).collect(), key=lambda r: r.doc_id)
    wanted = groups_by_brute_force([simhash(text) for text in texts], 4)
    assert wanted.count(0) > 10
    assert [r.component_id for r in rows] == wanted


def test_documents_without_an_id_or_with_a_shared_one(spark):
    rows = [(None, prose(1)), (5, prose(2)), (5, prose(2)), (None, prose(2)), (7, prose(3))]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 5, 5, 7]
