"""From raw documents to a tokenized training mix, in five stages.

Each stage is a function of (spark, documents, folder of tables).  ``run``
applies them one after the other and stores what each returns as Parquet, which
the next one reads; so a lost executor never costs more than the stage at work.
All stages but the last return the columns of the documents they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.bpe import Vocabulary, encode
from adlake.llm.mixing import mix_documents
from adlake.llm.quality_rules import drop_low_quality
from adlake.llm.secrets import redact_secrets
from adlake.llm.simhash_dedup import drop_near_duplicates
from adlake.session import run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are too short, repetitive or incompressible."""
    return drop_low_quality(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the lowest id of each group of near copies."""
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts; every document stays."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and samples documents so that the sources have their target shares."""
    return mix_documents(docs, share=1.5, cycle=(3, 1, 2))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document of the mix, as packed 32-bit integers."""
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = docs.select("doc_id", "source", encode("text", vocabulary).alias("token_ids"))
    return encoded.select("doc_id", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_first_copies),
    ("secret scan", hide_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the tokenized mix."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
