"""How the words of each source differ from those of the other sources in its language.

Texts are factored into chunks between white space, since the same chunks come again
and again:

1. Chunks are counted per document, and so per language and source: occurrences, and
   the documents that have each.  Spark brings all counts of a chunk together.
2. Every chunk that occurs anywhere is split into terms once.
3. The terms go back to the chunk's counts, which are summed per term.  Sources are
   compared by the shares that a language's frequent terms have in them.

How many documents have a term follows from the chunks' documents only within bounds:
``it`` and ``it,`` may share documents or not.  Where the bounds leave open whether a
term is frequent, its documents are counted exactly in a second reading.

All arithmetic is exact, on whole numbers.  Shares are smoothed and scaled to 10^9.

Defined results: null texts, languages and sources count as empty; a source without
terms has the smoothed share of every term; a language with one source has no pairs;
repeated rows are separate documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlake.llm.arrays import by_size
from adlake.llm.storage import sent_to_all, stored, written

#: A run of ASCII letters and all characters beyond ASCII; in UTF-8 bytes that is the second pattern.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
TERM_BYTES = re.compile(rb"[A-Za-z\x80-\xFF]+")
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_DOCUMENTS = 30
TOP_TERMS = 50
#: Added to every count.
SMOOTHING = 5
SCALE = 1_000_000_000
#: Terms and sources that one task compares at once.
TERMS_AT_ONCE = 2_000
SOURCES_AT_ONCE = 1_000
#: Characters of text whose chunks are counted together.
CHARS_AT_ONCE = 3_000_000
#: Up to so many terms, those to be counted again are sent to every executor.
TERMS_TO_ALL = 300_000
#: Up to so many rows, the smaller side of a join is sent to every executor.
ROWS_TO_ALL = 50_000


def chunk_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per lang, source and chunk of some documents: ``n`` occurrences, and ``docs``, the documents that have it."""
    for batch in batches:
        for part in by_size(batch["text"], CHARS_AT_ONCE):
            rows = batch.iloc[part]
            split = [text.encode().split() for text in rows["text"]]  # bytes: ASCII white space only
            every = np.empty(sum(map(len, split)), dtype=object)
            every[:] = [chunk for chunks in split for chunk in chunks]
            doc = np.repeat(np.arange(len(split)), [len(chunks) for chunks in split])
            code, chunks = pd.factorize(every)
            if not len(chunks):
                continue
            per_doc, n = np.unique(doc * len(chunks) + code, return_counts=True)
            doc, code = np.divmod(per_doc, len(chunks))
            group = rows.groupby(["lang", "source"]).ngroup().to_numpy()
            keys, at, place = np.unique(group[doc] * len(chunks) + code, return_index=True, return_inverse=True)
            yield pd.DataFrame({
                "lang": rows["lang"].to_numpy()[doc[at]],
                "source": rows["source"].to_numpy()[doc[at]],
                "chunk": chunks[code[at]],
                "n": np.bincount(place, weights=n).astype(np.int64),
                "docs": np.bincount(place),
            })


def candidate_terms(plain: DataFrame, least: int) -> DataFrame:
    """Per lang, source and term: ``n`` occurrences; and of the whole language ``n_lang`` and ``low``.

    At least ``low`` documents of the language have the term.  Terms that too few can
    have are left out.
    """
    counted = plain.mapInPandas(chunk_counts, "lang string, source string, chunk binary, n long, docs long")
    # All that is known of a chunk meets in one partition, so only this step and the next shuffle moves it.
    counts = counted.repartition("chunk").groupBy("chunk", "lang", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    uses = counts.groupBy("chunk").agg(F.collect_list(F.struct("lang", "source", "n", "docs")).alias("uses"))  # a use per source
    found = F.regexp_extract_all(F.col("chunk").cast("string"), F.lit(TERM), F.lit(0))
    terms = uses.select("uses", F.explode(found).alias("term")).select(F.translate("term", CAPITALS, SMALL).alias("term"), F.inline("uses"))
    per_source = terms.repartition("term").groupBy("term", "lang", "source").agg(
        F.sum("n").alias("n"), F.max("docs").alias("low"), F.sum("docs").alias("high")
    )
    whole = Window.partitionBy("term", "lang")
    totals = {name: F.sum(column).over(whole).alias(name) for name, column in (("n_lang", "n"), ("low", "low"), ("high", "high"))}
    return per_source.select("lang", "source", "term", "n", *totals.values()).where(F.col("high") >= least).drop("high")


def counted_again(plain: DataFrame, unsure: DataFrame, least: int) -> DataFrame:
    """Those of the (lang, term) ``unsure`` that at least so many documents of the language have."""
    few = unsure.limit(TERMS_TO_ALL + 1).select("term").toPandas()["term"]
    known = None if len(few) > TERMS_TO_ALL else {term.encode() for term in few}

    def terms_of(texts: pd.Series) -> pd.Series:
        found = (set(TERM_BYTES.findall(text.encode().lower())) for text in texts)  # lower() changes ASCII letters only
        return pd.Series([[term.decode() for term in (terms if known is None else terms & known)] for terms in found], dtype=object)

    having = plain.select("lang", F.explode(F.pandas_udf(terms_of, "array<string>")("text")).alias("term"))
    return having.groupBy("lang", "term").count().where(F.col("count") >= least).join(sent_to_all(unsure, ROWS_TO_ALL), ["lang", "term"]).select("lang", "term")


def share(n: str, total: str) -> Column:
    """The smoothed share of a count, from 1; ``n_terms`` holds the number of the language's frequent terms."""
    return F.expr(f"1 + ({SCALE} * (cast({n} as decimal(20,0)) + {SMOOTHING})) div ({total} + {SMOOTHING} * n_terms)")


def compare_sources(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The summed differences of all pairs of sources, over one block of terms and two tiles of sources.

    Terms that no source here uses differ by the same amount each.  The first block
    counts all of the language's terms so, and every block takes back those it has.
    """
    _, block, i, j = key
    base = rows[rows["term"].isna()].drop_duplicates("source")
    sources, tiles = base["source"].to_numpy(), base["tile"].to_numpy()
    own = rows[rows["term"].notna()]
    column, terms = pd.factorize(own["term"])
    lacking = base["share"].to_numpy(dtype=np.int64)
    unused = (base["n_terms"].max() if block == 0 else 0) - len(terms)
    shares = np.repeat(lacking[:, None], len(terms), axis=1)
    shares[pd.Index(sources).get_indexer(own["source"]), column] = own["share"]
    left, right = np.flatnonzero(tiles == i), np.flatnonzero(tiles == j)
    parts = []
    for at in left:
        difference = np.abs(shares[right] - shares[at]).sum(axis=1) + unused * np.abs(lacking[right] - lacking[at])
        others = right != at
        parts.append((np.repeat(sources[at], others.sum()), sources[right[others]], difference[others]))
    source, item, value = (np.concatenate(part) for part in zip(*parts)) if parts else ([], [], [])
    result = pd.DataFrame({"source": source, "item": item, "value": value})
    return result if i == j else pd.concat([result, result.rename(columns={"source": "item", "item": "source"})])


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language.

    Terms are dealt out in blocks.  Each block also gets a row without a term for every
    source, which holds the share of terms that the source lacks.
    """
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    n_tiles = most // SOURCES_AT_ONCE + 1
    blocks = F.floor(F.col("n_terms") / TERMS_AT_ONCE) + 1
    columns = ["lang", "block", "source", "term", "share", "n_terms"]
    lacking = groups.withColumn("none", F.lit(0)).select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"),
        F.when(F.col("n_terms") > 0, share("none", "n_source")).otherwise(0).alias("share"), "n_terms",
    )
    rows = shares.withColumn("block", F.pmod(F.xxhash64("term"), blocks)).select(columns).unionByName(lacking.select(columns))
    other = F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1)))
    rows = rows.withColumn("tile", F.pmod(F.xxhash64("source"), F.lit(n_tiles)).cast("int")).withColumn("other", other)
    rows = rows.withColumn("i", F.least("tile", "other")).withColumn("j", F.greatest("tile", "other")).drop("other")
    summed = rows.groupBy("lang", "block", "i", "j").applyInPandas(
        lambda key, part: compare_sources(key, part).assign(lang=key[0]), "lang string, source string, item string, value long"
    )
    return summed.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, lang_col: str = "lang", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """Per lang and source: its distance to every other source, and the terms it uses more than its language does.

    Rows are (lang, source, part, item, value, rank).  In part ``pair`` the item is
    another source, in part ``term`` one of the ``top`` terms with the largest
    difference.
    """
    texts = {"lang": lang_col, "source": source_col, "text": text_col}
    plain = docs.select(*(F.coalesce(F.col(column), F.lit("")).alias(name) for name, column in texts.items()))
    candidates = written(candidate_terms(plain, least))
    unsure = stored(candidates.where(F.col("low") < least).select("lang", "term").distinct())
    confirmed = stored(counted_again(plain, unsure, least))
    certain = candidates.where(F.col("low") >= least)
    used = certain.unionByName(candidates.join(sent_to_all(confirmed, ROWS_TO_ALL), ["lang", "term"])).drop("low")
    of_source = used.groupBy("lang", "source").agg(F.sum("n").alias("n_source"))
    kept = used.select("lang", "term", "n_lang").distinct()
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n_lang").alias("total_lang"))
    groups = plain.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
    groups = stored(groups.fillna(0, ["n_source", "n_terms", "total_lang"]))
    shares = used.join(sent_to_all(groups, ROWS_TO_ALL), ["lang", "source"]).withColumn("share", share("n", "n_source"))
    more = F.col("share") - share("n_lang", "total_lang")
    typical = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value")).where("value > 0")
    distances = source_distances(shares, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    largest_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    place = F.row_number().over(largest_first).cast("int")
    ranked = typical.withColumn("rank", place).where(F.col("rank") <= top)
    return distances.withColumn("rank", place).unionByName(ranked)
