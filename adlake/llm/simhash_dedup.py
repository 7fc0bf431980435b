"""SimHash near-duplicates, linked through a Gray-order hierarchical index.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes have it.  Fingerprints link at up to ``max_bits`` differing bits, and
documents that links connect form one group.

Equal fingerprints are merged first.  Two linked fingerprints agree on at least
one of max_bits + 1 segments, so each fingerprint goes to one bucket per
segment; a bucket with too many members is split into blocks that meet in pairs.
In a bucket, fingerprints are sorted by Gray rank, which puts those with common
bits together.  Runs of neighbours form nodes that hold the bits all their
members share, less those their parent already holds.  A search adds up the
differences on the way down and leaves a whole node once they exceed the limit,
or once all its members are known to be connected to the query.  So a large
group of near copies costs links in proportion to its size, not to its square.

Defined results: a text without words, null or empty, has fingerprint 0 and
links like any other.  Repeated rows share a group.  Texts are hashed whole.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.llm.arrays import ranges
from adlake.llm.components import connected_components
from adlake.llm.storage import stored

HASH_SEED = 42
BITS = 64
#: Fingerprints that a bucket holds on average, and that a block holds at most.
BUCKET_SIZE = 1024
BLOCK_SIZE = 100_000
#: Children of a node of the index, and pairs of query and node looked at together.
FAN = 16
PAIRS_AT_ONCE = 2_000_000


def simhash(text: str | None, shingle: int = 4) -> int:
    """The unsigned fingerprint of a text; only A to Z are lower-cased."""
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    hashes = [xxhash.xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:])]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle: int = 4) -> Column:
    """The fingerprint as a long with the same 64 bits."""

    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(text, shingle) for text in texts], dtype=np.uint64).view(np.int64))

    return F.pandas_udf(fingerprints, "long")(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit code in Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Codes in Gray order under nodes of shared bits; finds what lies within a distance."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes[np.argsort(gray_rank(codes))]
        everywhere, anywhere = self.codes, self.codes  # bits set in all members, and in some
        levels = [(everywhere, anywhere)]
        while len(everywhere) > FAN:
            firsts = np.arange(0, len(everywhere), FAN)
            everywhere = np.bitwise_and.reduceat(everywhere, firsts)
            anywhere = np.bitwise_or.reduceat(anywhere, firsts)
            levels.append((everywhere, anywhere))
        # From the top down: the pattern, and the shared bits that the parent doesn't hold.
        self.levels = []
        of_parent = np.zeros(1, dtype=np.uint64)
        for everywhere, anywhere in reversed(levels):
            shared = ~(everywhere ^ anywhere)
            self.levels.append((everywhere, shared & ~of_parent[np.arange(len(shared)) // FAN]))
            of_parent = shared

    def uniform(self, groups: np.ndarray) -> list[np.ndarray]:
        """For each level, the group that all members of a node belong to, or -1."""
        levels = [groups]
        while len(levels) < len(self.levels):
            below, firsts = levels[-1], np.arange(0, len(levels[-1]), FAN)
            low, high = np.minimum.reduceat(below, firsts), np.maximum.reduceat(below, firsts)
            levels.append(np.where(low == high, low, -1))
        return levels[::-1]

    def near(self, queries: np.ndarray, max_bits: int, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, member) within max_bits, both as places in ``codes``, of different groups."""
        query = np.repeat(queries, len(self.levels[0][0]))
        node = np.tile(np.arange(len(self.levels[0][0])), len(queries))
        differing = np.zeros(len(query), dtype=np.uint8)
        for depth, ((pattern, mask), group) in enumerate(zip(self.levels, self.uniform(groups))):
            if depth:
                children = np.minimum(FAN, len(pattern) - node * FAN)
                query, differing = np.repeat(query, children), np.repeat(differing, children)
                node = ranges(node * FAN, children)
            differing = differing + np.bitwise_count((self.codes[query] ^ pattern[node]) & mask[node])
            going_on = (differing <= max_bits) & (group[node] != groups[query])
            query, node, differing = query[going_on], node[going_on], differing[going_on]
        return query, node


def merge_groups(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the groups of each pair; a group is named by its lowest member's place."""
    while True:
        low, high = np.minimum(groups[a], groups[b]), np.maximum(groups[a], groups[b])
        if (low == high).all():
            return groups
        parent = np.arange(len(groups))
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        groups = parent[groups]


def link_codes(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For every code linked to another: the code, and one code of its connected group."""
    index = GrayIndex(codes)
    n = len(codes)
    groups = np.arange(n)
    at, step = 0, 1
    while at < n:
        # Few queries at first: what they connect is left out of the later searches.
        queries = np.arange(at, min(n, at + step))
        groups = merge_groups(groups, *index.near(queries, max_bits, groups))
        at, step = at + step, min(2 * step, max(1, PAIRS_AT_ONCE // n))
    linked = groups != np.arange(n)
    return index.codes[linked], index.codes[groups[linked]]


def code_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``code``s within max_bits of each other."""
    n_segments = max_bits + 1
    buckets = max(1, codes.count() // BUCKET_SIZE)
    bounds = [BITS * i // n_segments for i in range(n_segments + 1)]
    segments = F.array(
        *(F.shiftrightunsigned("code", low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in zip(bounds, bounds[1:]))
    )
    placed = codes.select("code", F.posexplode(segments).alias("segment", "value")).select(
        "code", "segment", F.pmod(F.xxhash64("value"), F.lit(buckets)).alias("bucket")
    )
    large = placed.groupBy("segment", "bucket").count().where(F.col("count") > BLOCK_SIZE)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK_SIZE), F.lit(1))
    block = F.pmod(F.xxhash64("code", F.lit(1)), "blocks")
    meeting = (
        placed.join(large, ["segment", "bucket"], "left")
        .withColumn("blocks", blocks)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("code", "segment", "bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )

    def links(bucket: pd.DataFrame) -> pd.DataFrame:
        a, b = link_codes(bucket["code"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return meeting.groupBy("segment", "bucket", "i", "j").applyInPandas(links, "a long, b long")


def lowest_ids(grouped: DataFrame) -> DataFrame:
    """Per ``code``: ``component_id``, the lowest ``first_id`` of its component.

    The codes of a large component are dealt to several tasks, and its lowest id goes to each.
    """
    blocks = F.ceil(F.count("*") / BLOCK_SIZE).alias("blocks")
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"), blocks)
    # Sent to all: one row for at least BLOCK_SIZE codes.
    large = F.broadcast(firsts.where("blocks > 1").select("component", "blocks"))
    block = F.pmod(F.xxhash64("code"), F.coalesce("blocks", F.lit(1)))
    dealt = grouped.join(large, "component", "left").select("code", "component", block.alias("block"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    firsts = firsts.select("component", "component_id", every_block.alias("block"))
    return dealt.join(firsts, ["component", "block"]).select("code", "component_id")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: its id, ``fingerprint`` (a long) and ``component_id``, the lowest id of its group."""
    coded = stored(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle).alias("code")))
    codes = stored(coded.groupBy("code").agg(F.min("id").alias("first_id")))
    reached = connected_components(stored(code_links(codes, max_bits))).withColumnRenamed("node", "code")
    grouped = codes.join(reached, "code", "left").withColumn("component", F.coalesce("component", "code"))
    labelled = lowest_ids(grouped)
    return coded.join(labelled, "code").select(F.col("id").alias(id_col), F.col("code").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The document with the lowest id of each group, with its columns unchanged.

    Rows that share an id stay or go together.  A null id counts as the highest.
    """
    groups = near_duplicate_groups(docs, shingle, max_bits, id_col, text_col)
    first = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("first_id")).distinct()
    return docs.join(first, docs[id_col].eqNullSafe(first["first_id"]), "left_semi")
