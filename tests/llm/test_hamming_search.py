from __future__ import annotations

import random

from pyspark.sql import functions as F

from adlake.llm.hamming_search import nearest_codes, sign_code


def nearest_by_brute_force(codes: dict[int, int], query: int, k: int) -> list[tuple[int, int]]:
    return sorted(((code ^ codes[query]).bit_count(), i) for i, code in codes.items() if i != query)[:k]


def test_same_neighbours_as_brute_force(spark):
    draw = random.Random(5)
    vectors = [[draw.gauss(0, 1) for _ in range(64)] for _ in range(150)]
    vectors += [[x if draw.random() > 0.1 else -x for x in vectors[i % 150]] for i in range(150)]
    vectors += [vectors[0]] * 60  # more copies than neighbours asked for
    rows = spark.createDataFrame([*enumerate(vectors), (900, None)], "vec_id long, v array<double>")
    rows = rows.withColumns({"code": F.lit("own"), "query": F.lit("own")})
    codes = {i: sum(1 << b for b, x in enumerate(vector) if x > 0) for i, vector in enumerate(vectors)}
    found: dict[int, list] = {}
    for r in nearest_codes(rows, F.col("vec_id") % 20 == 0, 5, "vec_id", sign_code("v")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.neighbour_id))
    assert found == {i: nearest_by_brute_force(codes, i, 5) for i in range(0, 360, 20)}


def test_repeated_rows_count_once(spark):
    vectors = {0: [1.0, 1.0, 1.0], 1: [1.0, 1.0, 1.0], 2: [1.0, 1.0, 1.0], 3: [1.0, 1.0, -1.0], 4: [1.0, -1.0, -1.0]}
    rows = spark.createDataFrame([(i, v) for i, v in vectors.items() for _ in range(6 if i < 2 else 1)], "vec_id long, v array<double>")
    found = nearest_codes(rows, F.col("vec_id") == 0, 4, "vec_id", sign_code("v")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 0), (0, 2, 2, 0), (0, 3, 3, 1), (0, 4, 4, 2)]


def test_few_or_no_rows(spark):
    rows = spark.createDataFrame([(0, [1.0, -1.0]), (1, [-1.0, -1.0]), (20, None)], "vec_id long, v array<double>")
    search = lambda rows: nearest_codes(rows, F.col("vec_id") % 20 == 0, 5, "vec_id", sign_code("v")).collect()
    assert [tuple(r) for r in search(rows)] == [(0, 1, 1, 1)]
    assert search(rows.limit(0)) == []
