"""All credentials here are made up for the tests."""

from __future__ import annotations

import re

from adlake.llm.secrets import KINDS, listed, redact_secrets, scan_secrets
from tests.llm.texts import documents, prose, with_clashing_columns

KEY = "Zq3xWm8RtY1uBv6nKp0sLd4fGh2j"
ACCESS = "AKIA" + "Q7" * 8
TEXTS = [
    f'élan "Password": "{"hunter2" * 2}" and {ACCESS}, AKIASHORT',
    "token=short secret=token:abcdefgh12 API_KEY = 'x.y/z+12345='",
    "deadbeef" * 4 + " " + "0123456789abcdef" * 3 + "g",
    f"only here: {KEY}",
    None,
    "",
    "nothing to see, tokens: 3 passwords",
    "token = " + "a1" * 20,
]


def certain_spans(text: str | None) -> str:
    text = text or ""
    spans = []
    for order, (name, pattern, group, least) in enumerate(
        [
            ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
            ("access", r"AKIA[A-Z0-9]+", 0, 16),
            ("hex", r"[0-9a-f]+", 0, 32),
        ]
    ):
        spans += [(m.start(), order, m.end(), name) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return ",".join(f"{name}:{start}:{end}" for start, _, end, name in sorted(spans))


def test_certain_spans_and_owned_keys(spark):
    docs = with_clashing_columns(documents(spark, TEXTS))
    rows = {r.doc_id: r.found for r in scan_secrets(docs).withColumn("found", listed("spans")).collect()}
    wanted = {i: certain_spans(text) for i, text in enumerate(TEXTS)}
    wanted[3] = f"key:11:{11 + len(KEY)}"
    assert rows == wanted
    assert scan_secrets(docs.limit(0)).count() == 0


def test_keys_that_many_owners_share_are_examples(spark):
    texts = [f"see {KEY}"] * 5 + [f"mine {KEY[::-1]}"] * 5
    docs = documents(spark, texts, ["a", "b", "c", None, "a"] + ["a", "b", "a", "b", "a"])
    rows = sorted(scan_secrets(docs).collect(), key=lambda r: r.doc_id)
    assert [len(r.spans) for r in rows] == [0] * 5 + [1] * 5
    assert {(KINDS[r.spans[0].kind].name, r.spans[0].n_repositories, r.spans[0].n_owners) for r in rows[5:]} == {("key", 5, 2)}


def test_keys_in_many_repositories_of_one_owner_are_examples(spark):
    docs = documents(spark, [f"see {KEY}"] * 40 + [f"mine {KEY[::-1]}"] * 2, ["a"] * 42)
    rows = sorted(scan_secrets(docs).collect(), key=lambda r: r.doc_id)
    assert [len(r.spans) for r in rows] == [0] * 40 + [1] * 2


def test_keys_count_and_show_inside_certain_spans_too(spark):
    # An example that most repositories assign, one key assigned and used, and a key that goes on after an access id.
    texts = [f"token={KEY}"] * 3 + [f"see {KEY}", f"secret: {KEY[::-1]}", f"use {KEY[::-1]}", f"{ACCESS}/{KEY[5:]}"]
    docs = documents(spark, texts, ["a", "b", "c", "d", "a", "b", "a"])
    rows = {r.doc_id: r for r in scan_secrets(docs).withColumn("found", listed("spans")).collect()}
    found = {i: r.found for i, r in rows.items()}
    end = len(ACCESS) + 1 + len(KEY) - 5
    assert found == {
        **{i: f"assign:0:{6 + len(KEY)}" for i in range(3)},
        3: "",
        4: f"assign:0:{8 + len(KEY)},key:8:{8 + len(KEY)}",
        5: f"key:4:{4 + len(KEY)}",
        6: f"access:0:{len(ACCESS)},key:0:{end}",
    }
    assert {(s.n_repositories, s.n_owners) for i in range(3) for s in rows[i].spans} == {(4, 4)}
    assert {(s.n_repositories, s.n_owners) for i in (4, 5) for s in rows[i].spans} == {(2, 2)}
    texts = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert (texts[3], texts[6]) == (f"see {KEY}", "[SECRET]")


def test_urls_and_paths_are_no_keys(spark):
    plain = [
        "see https://example.com/Docs/Guide2024/getting-started",
        "in /usr/lib/python3/dist-packages/PyQt5/QtCore and src/main/java/org/Apache2/HttpClient4Util/TestCase",
        "at https://example.org/2024/01/02/My-Long-Post-Title-Part-2",
    ]
    keys = [f"https://example.com/reset/{KEY}", "wJq3rXUtnF9MI/K7MDx2G/bPxR4iCYz8mPLq"]
    rows = sorted(scan_secrets(documents(spark, plain + keys)).collect(), key=lambda r: r.doc_id)
    assert [len(r.spans) for r in rows] == [0, 0, 0, 1, 1]


def test_redaction_keeps_everything_else(spark):
    docs = with_clashing_columns(documents(spark, [*TEXTS, prose(1), f"{ACCESS}x", "deadbeef" * 3000]))
    assert redact_secrets(docs.union(docs)).count() == 2 * docs.count()
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    texts = {r.doc_id: r.text for r in redacted.collect()}
    assert len(texts) == len(TEXTS) + 3
    assert texts[0] == 'élan "[SECRET]" and [SECRET], AKIASHORT'
    assert texts[3] == "only here: [SECRET]"
    assert (texts[4], texts[6], texts[8]) == (None, TEXTS[6], prose(1))
    assert (texts[9], texts[10]) == ("[SECRET]x", "[SECRET]")
