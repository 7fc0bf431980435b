from __future__ import annotations

import random
import string

from adlake.llm.quality_rules import drop_low_quality, judge_quality, repeated_words
from tests.llm.texts import documents, prose, with_clashing_columns


def test_repeated_words_match_a_direct_count():
    draw = random.Random(1)
    for _ in range(50):
        words = [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(0, 60))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(5)}
        assert repeated_words(words) == len(covered)


def test_counts_and_verdicts(spark):
    draw = random.Random(2)
    noise = " ".join("".join(draw.choices(string.ascii_letters + string.digits + "+/", k=40)) for _ in range(125))
    texts = [prose(1), prose(2, 20_000), "too few words", None, "", "a line\nb\n\n a\na line\nä#é <*>", "spam spam " * 40, noise]
    rows = {r.doc_id: r for r in judge_quality(documents(spark, texts)).collect()}
    assert [rows[i].kept for i in range(8)] == [True, True, False, False, False, False, False, False]
    assert (rows[5].n_words, rows[5].word_chars, rows[5].n_symbols, rows[5].n_dup_lines) == (8, 18, 4, 1)
    assert rows[6].n_repeat_words == 80
    assert not rows[7].base_failed  # only its ratio gives it away
    assert rows[3].n_words == rows[4].n_words == 0


def test_short_encoded_text_is_dropped(spark):
    """Made-up random words, as long as short documents."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices(string.ascii_letters + string.digits + "+/", k=20))
    noise = [" ".join(word() for _ in range(n)) for n in range(13, 49)]
    clean = [prose(i, n) for i, n in enumerate(range(60, 150, 5))]
    rows = sorted(judge_quality(documents(spark, noise + clean)).collect(), key=lambda r: r.doc_id)
    assert [r.kept for r in rows] == [False] * len(noise) + [True] * len(clean)


def test_columns_stay_and_empty_tables_work(spark):
    docs = with_clashing_columns(documents(spark, [prose(1), None, prose(1)]))
    kept = drop_low_quality(docs)
    assert kept.schema == docs.schema
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [0, 2]
    assert judge_quality(docs.limit(0)).count() == 0
