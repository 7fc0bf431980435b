"""Exact top-k search among binary codes by incremental multi-index hashing.

A 64-bit code is cut into SEGMENTS segments, each with an index of its own.  If
two codes differ in at most SEGMENTS * (r + 1) - 1 bits, they differ in at most r
bits in one segment.  So the search looks up all segment values at radius 0, 1,
2, ..., verifies the full distance of what it finds, and a query is done as soon
as its k-th distance is covered by the radius.  Only open queries go on.

A segment's index is dealt out by the leading bits of its values, so that a part
holds about PART_SIZE codes; a query visits the parts within the radius.  Where many
codes share a segment, their part is split into blocks, and a query visits them all.

Of rows with equal codes only the k + 1 lowest ids can appear in a result, so no
more are indexed, and queries with equal codes are searched once.

Defined results: neighbours come by distance and then id, never the query's own
row; a null vector is neither found nor answered; repeated rows count once;
fewer than k rows give what there is.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlake.llm.arrays import ranges
from adlake.llm.storage import stored

BITS, SEGMENTS = 64, 4
SEGMENT_BITS = BITS // SEGMENTS
PART_SIZE = 50_000
#: Look-ups and candidates held at once.
AT_ONCE = 1_000_000
FOUND = "query long, id long, distance int"


def sign_code(vector: Column | str) -> Column:
    """A long with bit i set where number i of up to 64 is above zero; null for a null vector."""
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda code, bit: code.bitwiseOR(bit))


def flips(bits: int, radius: int) -> np.ndarray:
    """All values of this many bits with ``radius`` bits set."""
    return np.array([sum(1 << bit for bit in chosen) for chosen in combinations(range(bits), radius)], dtype=np.int64)


def segment_value(codes: np.ndarray, segment: int) -> np.ndarray:
    return (codes.view(np.uint64) >> np.uint64(segment * SEGMENT_BITS)).astype(np.int64) & ((1 << SEGMENT_BITS) - 1)


def nearest(query: np.ndarray, ids: np.ndarray, distance: np.ndarray, k: int) -> np.ndarray:
    """Places of the k nearest different ids of each query."""
    order = np.lexsort((ids, distance, query))
    query, ids = query[order], ids[order]
    first = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.zeros(0, dtype=np.int64)
    rank = np.arange(len(query)) - np.repeat(first, np.diff(np.r_[first, len(query)]))
    return order[rank < k]


def look_up(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, segment: int, radius: int, k: int) -> pd.DataFrame:
    """The nearest codes whose segment differs from the query's in exactly ``radius`` bits."""
    values = segment_value(codes, segment)
    order = np.argsort(values, kind="stable")
    counts = np.bincount(values, minlength=1 << SEGMENT_BITS)
    starts = np.cumsum(counts) - counts
    masks = flips(SEGMENT_BITS, radius)
    found = []
    per_query = max(len(masks), len(codes) * len(masks) >> SEGMENT_BITS)
    step = max(1, AT_ONCE // per_query)
    for at in range(0, len(queries), step):
        some = queries[at : at + step]
        keys = segment_value(some, segment)[:, None] ^ masks
        hits = order[ranges(starts[keys.ravel()], counts[keys.ravel()])]
        query = np.repeat(np.arange(at, at + len(some)), counts[keys].sum(axis=1))
        distance = np.bitwise_count(queries[query].view(np.uint64) ^ codes[hits].view(np.uint64)).astype(np.int32)
        near = distance <= bounds[query]
        query, hits, distance = query[near], hits[near], distance[near]
        best = nearest(query, ids[hits], distance, k)
        found.append(pd.DataFrame({"query": queries[query[best]], "id": ids[hits[best]], "distance": distance[best]}))
    return pd.concat(found, ignore_index=True)


def searcher(radius: int, k: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The search of one part of a segment's index at one radius."""

    def search(key: tuple, codes: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if codes.empty or asking.empty:
            return pd.DataFrame({"query": [], "id": [], "distance": []})
        queries, bounds = asking["query"].to_numpy(), asking["bound"].to_numpy()
        return look_up(codes["code"].to_numpy(), codes["id"].to_numpy(), queries, bounds, int(key[0]), radius, k)

    return search


def top_codes(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k nearest (id, distance) of each distinct ``query`` code, from an index of (id, code)."""
    n = index.count()
    k = min(k, n)
    part_bits = min(SEGMENT_BITS, max(0, (n // PART_SIZE).bit_length()))
    segments = F.array(*(F.lit(s) for s in range(SEGMENTS)))

    def part(code: str) -> Column:
        value = F.expr(f"shiftrightunsigned({code}, cast(segment * {SEGMENT_BITS} as int))").bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
        return F.shiftright(value, SEGMENT_BITS - part_bits)

    parts = index.withColumn("segment", F.explode(segments)).withColumn("part", part("code"))
    sizes = parts.groupBy("segment", "part").count().select("segment", "part", (F.col("count") / (2 * PART_SIZE)).cast("int").alias("more_blocks"))
    sizes = F.broadcast(stored(sizes))  # SEGMENTS * 2 ** SEGMENT_BITS rows at most
    parts = parts.join(sizes, ["segment", "part"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("more_blocks") + 1)).drop("more_blocks")
    best = None
    still_open = queries.withColumn("bound", F.lit(BITS))
    for radius in range(SEGMENT_BITS + 1):
        leading = [int(f) for r in range(min(radius, part_bits) + 1) for f in flips(part_bits, r)]
        visits = (
            still_open.withColumn("segment", F.explode(segments))
            .withColumn("flip", F.explode(F.array(*(F.lit(f).cast("long") for f in leading))))
            .select("query", "bound", "segment", part("query").bitwiseXOR(F.col("flip")).alias("part"))
            .join(sizes, ["segment", "part"])
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("more_blocks").cast("long"))))
            .drop("more_blocks")
        )

        keys = ["segment", "part", "block"]
        found = parts.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(searcher(radius, k), FOUND)
        found = found if best is None else found.unionByName(best)
        by_distance = Window.partitionBy("query").orderBy("distance", "id")
        distinct = found.groupBy("query", "id").agg(F.min("distance").alias("distance"))
        best = stored(distinct.withColumn("place", F.row_number().over(by_distance)).where(F.col("place") <= k).drop("place"))
        reached = best.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("last"))
        covered = SEGMENTS * (radius + 1) - 1
        still_open = stored(
            queries.join(reached, "query", "left")
            .select("query", F.when(F.col("n") >= k, F.col("last")).otherwise(BITS).alias("bound"))
            .where(F.col("bound") > covered)
        )
        if still_open.isEmpty():
            break
    return best


def nearest_codes(rows: DataFrame, is_query: Column, k: int, id_col: str, code: Column) -> DataFrame:
    """For every different row that ``is_query`` marks: query_id, neighbour_id, rank and distance of its k nearest rows."""
    coded = stored(rows.select(F.col(id_col).alias("id"), code.alias("code"), is_query.alias("asks")).where("code is not null"))
    same_code = Window.partitionBy("code").orderBy("id")
    index = stored(coded.select("id", "code").distinct().select("id", "code", F.row_number().over(same_code).alias("n")).where(F.col("n") <= k + 1).drop("n"))
    asking = coded.where("asks").select(F.col("id").alias("query_id"), F.col("code").alias("query")).distinct()
    best = top_codes(index, stored(asking.select("query").distinct()), k + 1)
    nearest_first = Window.partitionBy("query_id").orderBy("distance", "id")
    others = asking.join(best, "query").where(F.col("id") != F.col("query_id"))
    return others.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select(
        "query_id", F.col("id").alias("neighbour_id"), "rank", "distance"
    )
