"""Best matches by inner product, against scores computed one by one."""

from __future__ import annotations

import math
import random

import pytest

from cellhour.llm import vector_top_k as search

VECTORS = "vec_id bigint, vector array<double>, rank string"


def expected(queries, candidates, k):
    def steps(vector):
        if vector is None or any(x is None or not math.isfinite(x) for x in vector):
            return None
        return [math.floor(search.STEPS * x) for x in vector]

    rows = []
    for query_id, vector, _ in queries:
        if query_id is None or (query := steps(vector)) is None:
            continue
        scores = [
            (-max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(query, other)))), vec_id)
            for vec_id, o, _ in candidates
            if vec_id is not None and vec_id != query_id and (other := steps(o)) is not None
        ]
        rows += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def found(spark, queries, candidates, k):
    given = spark.createDataFrame(queries, VECTORS).withColumnRenamed("vec_id", "query_id")
    return sorted(map(tuple, search.top_k(given, spark.createDataFrame(candidates, VECTORS), k).collect()))


def test_ties_copies_and_odd_vectors(spark):
    """Made-up vectors: half of them are one copy, others are null, empty, broken, short or huge."""
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(5)], "x") for i in range(120)]
    rows += [(i, [0.5, 0.25, 0.0, -1.0, 1.0], None) for i in range(120, 240)]
    rows += [(240, None, "x"), (241, [], "x"), (242, [1.0, None], "x"), (243, [math.nan], "x"), (244, [math.inf], "x")]
    rows += [(245, [2.0], "x"), (None, [1.0] * 5, "x"), (7, [9.0] * 5, "x"), (246, [0.0] * 5, "x")]
    queries = [r for r in rows if r[0] is None or r[0] % 20 == 0 or r[0] > 239]
    assert found(spark, queries, rows, 6) == expected(queries, rows, 6)


@pytest.mark.parametrize("size", [3e4, 1e8, 1e12])
def test_scores_are_exact_at_every_size(spark, size):
    rng = random.Random(6)
    rows = [(i, [rng.uniform(-size, size) for _ in range(3)], None) for i in range(30)]
    assert found(spark, rows[:5], rows, 4) == expected(rows[:5], rows, 4)


def test_fewer_candidates_than_asked_for_and_empty_tables(spark):
    rows = [(1, [1.0, 2.0], None), (2, [0.5, 0.5], None), (3, [-1.0, 0.0], None)]
    assert found(spark, rows, rows, 20) == expected(rows, rows, 20)
    assert found(spark, [], rows, 2) == [] and found(spark, rows, [], 2) == []
