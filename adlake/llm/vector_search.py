"""Approximate nearest neighbours by inner product, through a tree of k-means clusters.

1. Vectors are scaled into the unit ball and get one more component that puts them on
   its surface.  There the largest inner product is the shortest distance, so
   clusters by distance serve vectors of any length.
2. The tree is fitted on a sample of about SAMPLE vectors, and every vector goes to a leaf.
3. A query walks the tree best bin first: a priority queue gives the node with the
   nearest centre, whose children then join the queue, until enough leaves are found.
4. How many leaves are enough is calibrated: some CALIBRATION queries are compared
   with all vectors, and the visits widen until RECALL of their neighbours are found.

Leaves next to each other in the tree form parts.  A query goes once to each part that
it visits, with its leaves there; large parts are split into blocks of rows and of
queries, so that no task grows with the data.

Defined results: vectors that are null, zero or hold a null or non-finite component
take no part, nor do those of another length than most; rows without an id neither;
neighbours come by score and then id, never the query's own row; repeated rows count
once; fewer than k rows give what there is.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlake.llm.storage import stored

#: Vectors the tree is fitted on, children of a node, and rows that a leaf should hold.
SAMPLE = 20_000
CHILDREN = 16
LEAF_ROWS = 200
#: Sampled vectors that a leaf needs at least, which limits the leaves.
LEAF_SAMPLE = 10
ITERATIONS = 8
CALIBRATION = 256
RECALL = 0.95
#: Rows and queries that meet in one task, and queries looked at together.
PART_ROWS = 10_000
PART_QUERIES = 20_000
QUERIES_AT_ONCE = 512
FOUND = "query_id long, id long, score double"


def k_means(rows: np.ndarray, k: int, draw: np.random.Generator) -> np.ndarray:
    """Up to k cluster centres."""
    centres = np.unique(rows[draw.choice(len(rows), k, replace=False)], axis=0)
    for _ in range(ITERATIONS):
        nearest = closest(rows, centres)
        sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, rows)
        centres = sums[counts > 0] / counts[counts > 0, None]
    return centres


def closest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


class ClusterTree:
    """Nodes with a centre and their children; leaves are numbered so that neighbours in the tree are neighbours."""

    def __init__(self, sample: np.ndarray, n_rows: int) -> None:
        self.centres: list[np.ndarray] = [sample.mean(axis=0)]
        self.children: list[list[int]] = [[]]
        self.leaf: list[int] = [-1]
        self.n_leaves = 0
        self.grow(0, sample, n_rows / len(sample), np.random.default_rng(0))
        self.centres = np.array(self.centres)
        self.squares = (self.centres**2).sum(axis=1)

    def grow(self, node: int, sample: np.ndarray, rows_each: float, draw: np.random.Generator) -> None:
        wanted = int(min(CHILDREN, len(sample) * rows_each // LEAF_ROWS, len(sample) // LEAF_SAMPLE))
        centres = k_means(sample, wanted, draw) if wanted > 1 else sample[:1]
        if len(centres) < 2:
            self.leaf[node] = self.n_leaves
            self.n_leaves += 1
            return
        nearest = closest(sample, centres)
        for i in np.unique(nearest):
            self.children[node].append(len(self.centres))
            self.centres.append(centres[i])
            self.children.append([])
            self.leaf.append(-1)
        for child, i in zip(self.children[node], np.unique(nearest)):
            self.grow(child, sample[nearest == i], rows_each, draw)

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: from the root to the nearest child, and on."""
        result = np.zeros(len(rows), dtype=np.int32)
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            node, at = waiting.pop()
            if not self.children[node]:
                result[at] = self.leaf[node]
                continue
            children = np.array(self.children[node])
            nearest = closest(rows[at], self.centres[children])
            waiting += [(int(children[i]), at[nearest == i]) for i in np.unique(nearest)]
        return result

    def visits(self, queries: np.ndarray, n_leaves: int) -> np.ndarray:
        """The first ``n_leaves`` leaves of each query, best bin first."""
        order = np.empty((len(queries), n_leaves), dtype=np.int32)
        for query, distance in enumerate(self.squares - 2 * queries @ self.centres.T):
            distance = distance.tolist()
            queue = [(distance[0], 0)]
            found = 0
            while found < n_leaves:
                node = heappop(queue)[1]
                if self.children[node]:
                    for child in self.children[node]:
                        heappush(queue, (distance[child], child))
                else:
                    order[query, found] = self.leaf[node]
                    found += 1
        return order


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def on_sphere(vectors: np.ndarray, longest: float) -> np.ndarray:
    scaled = vectors / longest
    return np.c_[scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]


def as_queries(vectors: np.ndarray) -> np.ndarray:
    return np.c_[vectors / np.sqrt((vectors**2).sum(axis=1))[:, None], np.zeros(len(vectors))]


def best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best ids of each query."""
    order = np.lexsort((ids, -score, query))
    ordered = query[order]
    firsts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])
    rank = np.arange(len(ordered)) - np.repeat(firsts, np.diff(np.r_[firsts, len(ordered)]))
    return order[rank < k]


def near_top(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the k highest scores of each row, with all that may be equal to the last of them."""
    if scores.shape[1] > k:
        last = np.partition(scores, -k, axis=1)[:, -k, None]
        return np.nonzero(scores >= last - 1e-9 * np.abs(scores).max())
    return np.nonzero(np.ones(scores.shape, dtype=bool))


def search_part(rows: pd.DataFrame, asking: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of a part for each query, in the leaves that it visits."""
    if rows.empty or asking.empty:
        return pd.DataFrame({"query_id": [], "id": [], "score": []})
    rows = rows.drop_duplicates("id").sort_values("leaf", ignore_index=True)
    ids, vectors = rows["id"].to_numpy(), matrix(rows["vector"])
    leaves, starts = np.unique(rows["leaf"], return_index=True)
    found = []
    for at in range(0, len(asking), QUERIES_AT_ONCE):
        some = asking.iloc[at : at + QUERIES_AT_ONCE]
        query_ids, queries = some["query_id"].to_numpy(), matrix(some["vector"])
        query = np.repeat(np.arange(len(some)), some["leaves"].map(len))
        leaf = np.concatenate(some["leaves"].to_numpy())
        hits = []
        for number, start, end in zip(leaves, starts, [*starts[1:], len(rows)]):
            visitors = query[leaf == number]
            if len(visitors):
                i, j = near_top(queries[visitors] @ vectors[start:end].T, k + 1)
                hits.append((visitors[i], j + start))
        if not hits:
            continue
        i, j = (np.concatenate(part) for part in zip(*hits))
        others = query_ids[i] != ids[j]
        i, j = i[others], j[others]
        score = (queries[i] * vectors[j]).sum(axis=1)  # equal vectors get equal scores this way
        top = best(i, score, ids[j], k)
        found.append(pd.DataFrame({"query_id": query_ids[i[top]], "id": ids[j[top]], "score": score[top]}))
    return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, is_query: Column) -> DataFrame:
    """(id, vector, asks) of the rows that take part."""
    named = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = named.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return sound.where(F.size("vector") == (length["length"] if length else 0))


def calibrated_visits(index: DataFrame, tree: ClusterTree, k: int, n_queries: int) -> int:
    """How many leaves queries must visit to find RECALL of their k nearest rows."""
    chosen = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(n_queries)) < CALIBRATION
    tried = index.where(F.col("asks") & chosen).select("id", "vector").limit(2 * CALIBRATION).toPandas()
    if tried.empty:
        return tree.n_leaves
    query_ids, queries = tried["id"].to_numpy(), matrix(tried["vector"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        so_far = None
        for batch in batches:
            if batch.empty:
                continue
            i, j = near_top(queries @ matrix(batch["vector"]).T, k + 1)
            hits = batch.iloc[j].reset_index(drop=True)
            hits = hits.assign(query=i, score=(queries[i] * matrix(hits["vector"])).sum(axis=1)).drop(columns="vector")
            hits = hits[query_ids[i] != hits["id"]]
            so_far = hits if so_far is None else pd.concat([so_far, hits], ignore_index=True)
            so_far = so_far.iloc[best(so_far["query"].to_numpy(), so_far["score"].to_numpy(), so_far["id"].to_numpy(), k)]
        if so_far is not None:
            yield so_far[["query", "id", "leaf", "score"]]

    nearest = index.select("id", "vector", "leaf").mapInPandas(compare, "query int, id long, leaf int, score double")
    first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    true = nearest.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k).select("query", "leaf").toPandas()
    order = tree.visits(as_queries(queries), tree.n_leaves)
    at = np.empty_like(order)
    np.put_along_axis(at, order, np.arange(tree.n_leaves, dtype=np.int32)[None], axis=1)
    found_by = np.bincount(at[true["query"], true["leaf"]], minlength=tree.n_leaves).cumsum()
    return int(np.searchsorted(found_by, RECALL * len(true))) + 1


def nearest_vectors(rows: DataFrame, is_query: Column, k: int, id_col: str, vector_col: str) -> DataFrame:
    """For every row that ``is_query`` marks: (query_id, rank, id, score) of the k nearest rows found."""
    spark = rows.sparkSession
    usable = usable_vectors(rows, id_col, vector_col, is_query)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    n, n_queries, longest = usable.agg(F.count("*"), F.count_if("asks"), F.sqrt(F.max(square))).first()
    if not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    fitted = usable.where(F.pmod(F.xxhash64("id"), F.lit(n)) < SAMPLE).select("vector").toPandas()
    tree = ClusterTree(on_sphere(matrix(fitted["vector"]), longest), n)

    leaf = F.pandas_udf(lambda vectors: pd.Series(tree.leaf_of(on_sphere(matrix(vectors), longest))), "int")
    # Of equal vectors only the k + 1 lowest ids can be among anyone's nearest.
    copies = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    placed = stored(usable.withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy").withColumn("leaf", leaf("vector")))
    n_visits = calibrated_visits(placed, tree, k, n_queries)

    rows_in = np.zeros(tree.n_leaves, dtype=np.int64)
    for row in placed.groupBy("leaf").count().collect():  # a row per leaf
        rows_in[row["leaf"]] = row["count"]
    part_of = (np.cumsum(rows_in) - rows_in) // PART_ROWS

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), QUERIES_AT_ONCE):
                some = batch.iloc[at : at + QUERIES_AT_ONCE]
                leaves = np.sort(tree.visits(as_queries(matrix(some["vector"])), n_visits), axis=1)
                parts = part_of[leaves]
                query, first = np.nonzero(np.c_[np.ones(len(some), dtype=bool), parts[:, 1:] != parts[:, :-1]])
                ends = np.where(np.r_[query[1:] == query[:-1], False], np.r_[first[1:], 0], n_visits)
                yield pd.DataFrame({
                    "query_id": some["id"].to_numpy()[query],
                    "vector": some["vector"].to_numpy()[query],
                    "part": parts[query, first],
                    "leaves": [leaves[q, a:b] for q, a, b in zip(query, first, ends)],
                })

    element = dict(usable.dtypes)["vector"]
    asking = usable.where("asks").select("id", "vector")
    asking = stored(asking.mapInPandas(visit, f"query_id long, vector {element}, part long, leaves array<int>"))
    visitors = {row["part"]: row["count"] for row in asking.groupBy("part").count().collect()}  # a row per part
    rows_of_part = np.bincount(part_of, weights=rows_in)
    blocks = spark.createDataFrame(
        [(i, int(part), int(rows_of_part[part]) // (2 * PART_ROWS) + 1, visitors.get(part, 0) // PART_QUERIES + 1) for i, part in enumerate(part_of.tolist())],
        "leaf int, part long, row_blocks long, query_blocks long",
    )

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    # The table of leaves is bounded by the sample, so it may be sent to all.
    dealt = placed.join(F.broadcast(blocks), "leaf").select(
        "id", "vector", "leaf", "part", F.pmod(F.xxhash64("id"), "row_blocks").alias("i"), every("query_blocks").alias("j")
    )
    sent = asking.join(F.broadcast(blocks.drop("leaf").distinct()), "part").select(
        "query_id", "vector", "leaves", "part", every("row_blocks").alias("i"), F.pmod(F.xxhash64("query_id"), "query_blocks").alias("j")
    )
    keys = ["part", "i", "j"]
    found = dealt.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(lambda own, asked: search_part(own, asked, k), FOUND)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score")
