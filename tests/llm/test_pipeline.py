from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.texts import documents, prose, with_clashing_columns


def test_every_stage_takes_effect(spark, tmp_path):
    made_up_key = "token = 0123456789abcdef0123456789abcdef"
    texts = [prose(i, 200) for i in range(40)]
    texts += [texts[0], f"{texts[1]} end", f"{prose(50, 200)} {made_up_key}", "too short", None, "spam " * 300]
    docs = with_clashing_columns(documents(spark, texts))
    ids, schemas = [], []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path / str(number))
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        schemas.append(docs.columns)
        if number == 2:
            assert docs.where(F.col("doc_id") == 42).first().text == f"{prose(50, 200)} [SECRET]"
            assert docs.where(F.length("text") != F.col("n_chars")).count() == 0
    assert schemas[0] == schemas[1] == schemas[2] == schemas[3]
    assert ids[0] == {*range(43)}
    assert {0, 40} & ids[1] == {0} and ids[1] >= {*range(40), 42}
    assert ids[2] == ids[1]
    assert docs.where("n_tokens * 4 != octet_length(token_ids) or n_tokens = 0").count() == 0


def test_run_stores_the_mix(spark, small_dir):
    mixed = corpus_pipeline.run(spark, small_dir)
    assert mixed.count() > 0
    assert os.path.exists(mixed.inputFiles()[0].removeprefix("file:"))


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    docs = documents(spark, [None]).limit(0)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
    assert docs.count() == 0


def test_secrets_are_hidden_without_a_column_of_lengths(spark):
    docs = documents(spark, ["made up: token = 0123456789abcdef", None]).drop("n_chars")
    hidden = corpus_pipeline.hide_secrets(spark, docs, "")
    assert hidden.columns == docs.columns
    assert {r.text for r in hidden.collect()} == {"made up: [SECRET]", None}
