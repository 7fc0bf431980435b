"""The operators applied to a folder of tables, with production settings.

Each function takes (spark, folder) and returns one row per input row.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.bpe import Vocabulary, round_trip
from adlake.llm.byte_dedup import drop_repeated_bytes
from adlake.llm.hamming_search import nearest_codes, sign_code
from adlake.llm.html_text import extract_text
from adlake.llm.language_id import fit_languages, language
from adlake.llm.mixing import mix_sizes
from adlake.llm.passage_dedup import drop_repeated_passages
from adlake.llm.periodic_runs import find_runs
from adlake.llm.quality_rules import judge_quality
from adlake.llm.secrets import KINDS, Kind, is_certain, listed, scan_secrets
from adlake.llm.simhash_dedup import near_duplicate_groups
from adlake.llm.term_divergence import source_divergence
from adlake.llm.vector_search import nearest_vectors


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes from every document."""
    mix = mix_sizes(documents(spark, folder), share=1.5, cycle=(3, 1, 2))
    taken = (F.col("copies") * F.col("size")).cast("long")
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), "source", "copies")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it is kept."""
    return judge_quality(documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = near_duplicate_groups(documents(spark, folder), shingle=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document to tokens and back, with digests of both.

    ``tokenizer_dir`` holds byte_bpe_50k.json; it defaults to TOKENIZER_DIR.
    """
    vocabulary = Vocabulary.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = documents(spark, folder).select("doc_id", round_trip("text", vocabulary).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = documents(spark, folder)
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: how many of each certain kind, and all spans."""
    spans = F.col("spans")

    def count(kind: Kind) -> Column:
        place = KINDS.index(kind)  # a second parameter of the lambda would be the span's position
        return F.size(F.filter(spans, lambda span: span["kind"] == place)).cast("long").alias(f"n_{kind.name}")

    counts = [count(kind) for kind in KINDS if kind.certain]
    return scan_secrets(documents(spark, folder)).select(
        "doc_id", *counts, F.sha2(listed(F.filter(spans, is_certain)), 256).alias("base_sha256"), listed(spans).alias("spans")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier document has."""
    kept = drop_repeated_passages(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without long strings that occur anywhere else."""
    kept = drop_repeated_bytes(documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_codes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k nearest rows, by the signs of their vectors, of every twentieth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_codes(vectors, F.col("vec_id") % 20 == 0, k, "vec_id", sign_code("embedding"))


def similar_vectors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k nearest rows of every embedding, by the signs of up to 64 numbers.

    Only vectors of equal length are compared.  Those that are null or empty or hold a
    null or NaN take no part.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    vectors = vectors.where((F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)))
    lengths = sorted(row[0] for row in vectors.select(F.size("embedding")).distinct().limit(65).collect())
    if lengths and lengths[-1] > 64:
        raise ValueError(f"a sign code has 64 bits, and there are vectors of {lengths[-1]} numbers")
    found = [nearest_codes(vectors.where(F.size("embedding") == n), F.lit(True), k, "vec_id", sign_code("embedding")) for n in lengths or [1]]
    return reduce(DataFrame.unionByName, found).select(F.col("query_id").alias("vec_id"), "rank", "neighbour_id", "distance")


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k rows with the largest inner product, as far as found, for every twentieth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    found = nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k, "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repetitions(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the most repetitive one, and digests of all runs and of the text without them."""
    found = docs.select("doc_id", find_runs("text").alias("found"))
    runs = F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"), F.col("found.periods").alias("period"))
    found = found.select("doc_id", runs.alias("runs"), "found.collapsed")

    def better(best: Column, run: Column) -> Column:
        # Fractions are compared crosswise, so exactly.  Runs come by start, and then period.
        return F.when(best.isNotNull() & (best["length"] * run["period"] >= run["length"] * best["period"]), best).otherwise(run)

    run_type = "struct<start:bigint,length:bigint,period:bigint>"
    most = F.aggregate("runs", F.lit(None).cast(run_type), lambda best, run: better(best, run).cast(run_type))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), F.array_join(lines, "").alias("lines"), "collapsed"
    ).select(
        "doc_id",
        "n_runs",
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of every two sources of a language lie apart, and the terms that mark each source."""
    return source_divergence(documents(spark, folder))
