from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from adlake.llm.bpe import Vocabulary, decode, decode_ids, encode, encode_texts
from tests.llm.texts import documents, prose

ODD = [
    "", "a", " ", "aaaaaaa aaa aaaa", "a<|endoftext|>b <|endoftext|>", "  \n\n  x\t\t y  ", "\x1c \x85\xa0 z",
    "日本語 テキスト 🎉🎉🎉", "don't we'll I'm  's", "\x00\x00 ´`", "x" * 5000, " " * 3000, "١٢٣ ½ ²", "é ​﻿", "word " * 20_000,
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_same_tokens_as_the_reference_library(path):
    vocabulary, library = Vocabulary.load(path), Tokenizer.from_file(path)
    texts = [*ODD, *(prose(i, 300) for i in range(20))]
    packed = encode_texts(texts, vocabulary)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [decode_ids(ids, vocabulary) for ids in packed] == texts


def test_columns_round_trip(spark, path):
    vocabulary = Vocabulary.load(path)
    docs = documents(spark, [None, *ODD, "a", "a"])
    ids = docs.select("doc_id", "text", encode("text", vocabulary).alias("ids"))
    rows = ids.select("*", decode("ids", vocabulary).alias("back")).collect()
    assert len(rows) == len(ODD) + 3
    assert all(r.back == (r.text or "") for r in rows)
    assert ids.limit(0).count() == 0
